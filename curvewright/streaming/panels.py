"""Streaming jobs for panel rows that arrive in date order per market across batches.

Spark keeps a small state per market. A row dated on or before the market's latest processed date
is a duplicate or is out of order. It does not affect the results, and its key and input columns
are written to the ``out_of_order`` table.
"""

from abc import abstractmethod
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, unix_date
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from curvewright.operators.cross_market import (
    LEAD_LAG_COLUMNS,
    LEAD_LAG_WINDOW,
    SHIFT_ROWS,
    with_lead_lag,
    with_spread_and_return,
)
from curvewright.operators.curve import with_spreads
from curvewright.operators.fx import (
    RETURN_HORIZONS,
    VOL_WINDOWS,
    with_returns,
    with_volatility,
)
from curvewright.operators.panel import clean_panel
from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import PANEL_KEY, SPREAD_LEGS
from curvewright.session import cached
from curvewright.streaming.job import StreamJob, append_if_not_empty, write_stateful


class _OrderedPanelJob(StreamJob):
    """Base class for jobs whose prepared stream flags out-of-order rows with ``is_behind``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str,
        inputs: Sequence[str],
    ) -> None:
        super().__init__(spark, folder)
        self.inputs = inputs
        self.output = self.log(name, schema)
        self.out_of_order = self.log("out_of_order", _measure_schema(inputs))

    @abstractmethod
    def new_output(self, df: DataFrame) -> DataFrame:
        """Compute the rows to append from the in-order rows of a prepared batch."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            output = self.new_output(batch.where("NOT is_behind"))
            write_stateful(self.output.append, output, batch_id)
            rejected = batch.where("is_behind").select(*PANEL_KEY, *self.inputs)
            append_if_not_empty(self.out_of_order, rejected, batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class LiveVolatility(_OrderedPanelJob):
    """Append each new day's returns and realised volatilities."""

    MEASURES = (*RETURN_HORIZONS, *VOL_WINDOWS)

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = _measure_schema(self.MEASURES)
        super().__init__(spark, folder, "fx_volatility", schema, ["fx_rate"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        lookback = max(*RETURN_HORIZONS.values(), *VOL_WINDOWS.values())
        return with_lookback_rows(clean_panel(stream), self.inputs, lookback)

    def new_output(self, df: DataFrame) -> DataFrame:
        new_rows = with_volatility(with_returns(df)).where("is_new")
        return new_rows.select(*PANEL_KEY, *self.MEASURES)


class LiveLeadLag(_OrderedPanelJob):
    """Append each day's lead-lag correlation once the five following days have arrived."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        schema = _measure_schema(LEAD_LAG_COLUMNS)
        super().__init__(spark, folder, "lead_lag", schema, [*SPREAD_LEGS, "fx_rate"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Cover the pending rows, the oldest pending row's window, and that window's lag.
        lookback = SHIFT_ROWS + (LEAD_LAG_WINDOW - 1) + SHIFT_ROWS
        return with_lookback_rows(clean_panel(stream), self.inputs, lookback)

    def new_output(self, df: DataFrame) -> DataFrame:
        signals = with_spread_and_return(df)
        flagged = signals.withColumn("is_due", BY_MARKET.lead("is_new", SHIFT_ROWS))
        return (
            with_lead_lag(flagged).where("is_due").select(*PANEL_KEY, *LEAD_LAG_COLUMNS)
        )


class RegimeAlerts(_OrderedPanelJob):
    """Append an alert for each curve regime change. Rows without a spread are skipped."""

    SCHEMA = (
        "market_id bigint, obs_date date, from_regime string, to_regime string, "
        "spread_2s10s double, rows_in_previous bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder, "regime_changes", self.SCHEMA, ["spread_2s10s"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            with_spreads(clean_panel(stream))
            .select(*PANEL_KEY, "spread_2s10s", col("curve_regime").alias("to_regime"))
            .withColumn("day", unix_date("obs_date"))
            .where(col("to_regime").isNotNull())
            .groupBy("market_id")
            .applyInPandasWithState(
                _track_regime,
                f"{self.SCHEMA}, day int, is_behind boolean",
                "last_day int, regime string, spell_rows bigint",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )

    def new_output(self, df: DataFrame) -> DataFrame:
        return df.drop("day", "is_behind")


def with_lookback_rows(
    panel: DataFrame, columns: Sequence[str], lookback: int
) -> DataFrame:
    """Prepend each market's last ``lookback`` rows to its new rows, which are flagged ``is_new``.

    This lets micro-batches reuse the batch operators, so streaming and batch results match. Rows
    arriving with a date on or before the last processed date are flagged ``is_behind``.
    """
    fields = ["day", *columns]

    def prepend_history(
        key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        history = dict(zip(fields, state.getOption or [[] for _ in fields]))
        out_of_order, new_rows = _split_at_date(
            chunks, max(history["day"], default=None)
        )
        combined = {name: [*history[name], *new_rows[name].tolist()] for name in fields}
        state.update(tuple(combined[name][-lookback:] for name in fields))
        is_new = np.arange(len(combined["day"])) >= len(history["day"])
        yield pd.DataFrame(
            {"market_id": key[0], **combined, "is_new": is_new, "is_behind": False}
        )
        yield out_of_order.assign(is_new=False, is_behind=True)

    value_ddl = ", ".join(f"{name} double" for name in columns)
    array_ddl = ", ".join(f"{name} array<double>" for name in columns)
    return (
        panel.select("market_id", unix_date("obs_date").alias("day"), *columns)
        .groupBy("market_id")
        .applyInPandasWithState(
            prepend_history,
            f"market_id bigint, day int, {value_ddl}, is_new boolean, is_behind boolean",
            f"day array<int>, {array_ddl}",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("obs_date", date_from_unix_date("day"))
        .drop("day")
    )


def _track_regime(
    key: tuple[int], chunks: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    last_day, regime, run_length = state.getOption or (None, None, 0)
    out_of_order, new_rows = _split_at_date(chunks, last_day)
    yield out_of_order.assign(from_regime=regime, rows_in_previous=0, is_behind=True)
    if new_rows.empty:
        return
    regimes = new_rows["to_regime"].to_numpy()
    prev_regimes = np.append(regime or regimes[0], regimes[:-1])
    change_indices = np.flatnonzero(regimes != prev_regimes)
    run_lengths = np.diff([-run_length, *change_indices, len(new_rows)])
    state.update((int(new_rows["day"].iloc[-1]), regimes[-1], int(run_lengths[-1])))
    yield new_rows.iloc[change_indices].assign(
        from_regime=prev_regimes[change_indices],
        rows_in_previous=run_lengths[:-1],
        is_behind=False,
    )


def _split_at_date(
    chunks: Iterable[pd.DataFrame], last_day: int | None
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Deduplicate and sort a market's rows by day, then split them after ``last_day``."""
    pdf = pd.concat(chunks).drop_duplicates("day").sort_values("day")
    split_index = (
        0 if last_day is None else pdf["day"].searchsorted(last_day, side="right")
    )
    return pdf.iloc[:split_index], pdf.iloc[split_index:]


def _measure_schema(measures: Sequence[str]) -> str:
    return "market_id bigint, obs_date date, " + ", ".join(
        f"{name} double" for name in measures
    )
