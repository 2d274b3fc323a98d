"""Results must be independent of future rows, other markets and input partitioning."""

import pytest

from curvewright.models.nelson_siegel import fit_nelson_siegel
from curvewright.operators import cross_market, curve, fx, quality
from curvewright.operators.panel import fill_panel
from curvewright.operators.quotes import fill_quotes, quote_outliers
from curvewright.plans.inputs import read_panel
from curvewright.sources.tables import read_table
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "operator",
    [
        fill_panel,
        curve.curve_table,
        quality.outlier_cells,
        fx.fx_trend,
        fx.vol_regime_as_known,
    ],
)
def test_operator_has_no_lookahead_bias(spark, odd_dir, operator):
    panel = read_panel(spark, odd_dir)
    before_cutoff = "obs_date < '2022-03-01'"
    expected = operator(panel).where(before_cutoff).toArrow()
    assert expected.num_rows > 0
    assert_same_rows(operator(panel.where(before_cutoff)), expected)


@pytest.mark.parametrize(
    "operator", [fx.fx_table, cross_market.cross_market_table, fit_nelson_siegel]
)
def test_markets_are_processed_independently(spark, odd_dir, operator):
    panel = read_panel(spark, odd_dir)
    expected = operator(panel).toPandas().query("market_id == 4")
    assert_same_rows(operator(panel.where("market_id = 4")), expected)


@pytest.mark.parametrize("operator", [fill_quotes, quote_outliers])
def test_repartitioning_and_duplicates_do_not_change_results(
    spark, odd_dir, small_pieces, operator
):
    quotes = read_table(spark, odd_dir, "quotes")
    assert_same_rows(operator(quotes.union(quotes).repartition(13)), operator(quotes))
