"""Logistic regression models that predict recessions and FX direction from the 2s10s spread."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, count_if, exp, lit

from curvewright.functions.dates import month_start
from curvewright.functions.numeric import (
    clamp,
    finite_or_null,
    power_of_two_scale,
    spread_2s10s,
)
from curvewright.operators.cross_market import SHIFT_ROWS, with_spread_and_return
from curvewright.operators.timeline import BY_MARKET
from curvewright.schema import PANEL_KEY
from curvewright.session import checkpoint

# Log odds are clamped to this bound so that no probability is exactly 0 or 1.
MAX_LOG_ODDS = 30.0


def predict_recession_probability(
    panel: DataFrame,
    recession_months: DataFrame,
    train_before: date,
    months_ahead: int = 12,
) -> DataFrame:
    """Predict the recession probability ``months_ahead`` from each market's monthly mean spread.

    A single model is pooled across markets and trained on the months before ``train_before`` with a
    known ``outcome``.
    """
    outcomes_df = recession_months.select(
        "market_id",
        add_months("month_start", -months_ahead).alias("month_start"),
        col("in_recession").alias("outcome"),
    )
    is_training = col("outcome").isNotNull() & (col("month_start") < train_before)
    # Scaling by a power of two is exact and keeps a month's sum of finite spreads from overflowing.
    mean_spread = avg(finite_or_null(spread_2s10s()) / 32) * 32
    monthly_df = checkpoint(
        panel.groupBy("market_id", month_start("obs_date").alias("month_start"))
        .agg(mean_spread.alias("mean_spread"))
        .dropna()
        .join(outcomes_df, ["market_id", "month_start"], "left")
        .withColumn("is_training", is_training)
    )
    probability = fit_logistic(
        monthly_df.where("is_training"), ["mean_spread"], "outcome"
    )
    return monthly_df.withColumn("probability", probability)


def predict_fx_direction(panel: DataFrame, train_before: date) -> DataFrame:
    """Predict the probability of a positive next return for dates on or after ``train_before``.

    The features are the spread, its change over five rows and the daily return. A single model is
    pooled across markets and trained only on days whose next return was known before
    ``train_before``. Days whose next return is zero are excluded.
    """
    features = ["spread_2s10s", "spread_change", "return_daily"]
    spread = col("spread_2s10s")
    examples_df = checkpoint(
        with_spread_and_return(panel)
        .withColumns(
            {
                "spread_change": finite_or_null(
                    spread - BY_MARKET.lag(spread, SHIFT_ROWS)
                ),
                "next_return": BY_MARKET.lead("return_daily"),
                "next_date": BY_MARKET.lead("obs_date"),
            }
        )
        .where(col("next_return") != 0)
        .dropna(subset=features)
        .select(
            *PANEL_KEY,
            *features,
            "next_date",
            (col("next_return") > 0).alias("went_up")
        )
    )
    train_df = examples_df.where(col("next_date") < train_before)
    probability = fit_logistic(train_df, features, "went_up")
    test_df = examples_df.where(col("obs_date") >= train_before)
    return test_df.select(*PANEL_KEY, "went_up", probability.alias("probability_up"))


def fit_logistic(train_df: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit an unpenalised logistic regression and return its probability as a column expression.

    Falls back to the smoothed base rate if the training data does not contain both classes.
    """
    max_abs_exprs = (F.max(F.abs(name)) for name in features)
    n_rows, n_positive, *max_abs_values = train_df.agg(
        count("*"), count_if(label), *max_abs_exprs
    ).first()
    if n_positive in (0, n_rows):
        return lit((n_positive + 1) / (n_rows + 2))
    # Feature scaling prevents variance overflow without changing the predicted probabilities.
    scaled_features = {
        name: col(name) * power_of_two_scale(max_abs, bits=0)
        for name, max_abs in zip(features, max_abs_values)
    }
    labelled_df = train_df.withColumns(
        {**scaled_features, "label": col(label).cast("double")}
    )
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled_df)
    model = LogisticRegression(
        family="binomial", regParam=0.0, maxIter=200, tol=1e-8
    ).fit(assembled_df)
    weights = model.coefficients.toArray().tolist()
    log_odds = (
        sum(x * weight for x, weight in zip(scaled_features.values(), weights))
        + model.intercept
    )
    return 1 / (1 + exp(-clamp(log_odds, -MAX_LOG_ODDS, MAX_LOG_ODDS)))
