"""Shared fixtures for the SparkSession and the input data directories."""

import os

import pytest

from curvewright.operators import blocks, screening, tiles
from curvewright.session import build_session
from tests.odd_tables import make_edge_case_rows
from tests.support import write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        local_cores=4,
        settings={
            "spark.ui.showConsoleProgress": "false",
            # The executor loss tests fail the same stage several times in a row.
            "spark.stage.maxConsecutiveAttempts": "50",
            # Input timestamps are timezone-naive, so results must not depend on this setting.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables.",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample")
    )


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture
def small_pieces(monkeypatch):
    """Force small series and groups to split into many blocks and tiles, as large ones do."""
    monkeypatch.setattr(blocks, "MIN_BLOCK_ROWS", 1)
    monkeypatch.setattr(tiles, "MARKETS_PER_PART", 3)
    monkeypatch.setattr(screening, "WIDENING", 3)
    monkeypatch.setattr(screening, "SKETCHES_PER_BLOCK", 4)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Parametrize over the sample tables and the edge-case tables (with small blocks and tiles)."""
    if request.param == "odd":
        request.getfixturevalue("small_pieces")
    return request.getfixturevalue(f"{request.param}_dir")
