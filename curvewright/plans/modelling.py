"""Jobs that fit models to the panels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from curvewright.models import classifiers, factors
from curvewright.models.change_points import segment_spreads
from curvewright.models.garch import fit_garch
from curvewright.models.hidden_regimes import fit_hidden_regimes
from curvewright.models.nelson_siegel import fit_nelson_siegel
from curvewright.models.shapes import cluster_curve_shapes
from curvewright.models.vol_forecast import forecast_volatility
from curvewright.plans.inputs import date_or_today, read_histories, read_panel
from curvewright.sources.tables import read_table


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each market's returns and forecast next-day volatility."""
    return fit_garch(read_histories(spark, data_dir))


def hidden_vol_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit calm and stressed regimes to each exchange rate and estimate daily stress probabilities."""
    return fit_hidden_regimes(read_histories(spark, data_dir))


def vol_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast volatility over the next 20 days, refitting each year on past data only."""
    return forecast_volatility(read_histories(spark, data_dir))


def spread_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each market's history at change points in the mean of its 2s10s spread."""
    return segment_spreads(read_histories(spark, data_dir))


def nelson_siegel_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Nelson-Siegel curve for each day, with one decay parameter per market."""
    return fit_nelson_siegel(read_panel(spark, data_dir))


def curve_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of each market's daily yield changes."""
    return factors.curve_factors(read_histories(spark, data_dir))


def curve_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group curve shapes into five clusters and assign one to each market and date."""
    return cluster_curve_shapes(read_panel(spark, data_dir))


def recession_probability(
    spark: SparkSession, data_dir: str, *, train_before: date | None = None
) -> DataFrame:
    """Predict the probability of recession twelve months ahead for each market and month."""
    panel = read_panel(spark, data_dir)
    labels = read_table(spark, data_dir, "recession_months")
    return classifiers.predict_recession_probability(
        panel, labels, date_or_today(train_before)
    )


def fx_direction_model(
    spark: SparkSession, data_dir: str, *, train_before: date | None = None
) -> DataFrame:
    """Predict the probability of a next-day exchange rate rise for dates after the training period.

    By default, the training period ends one year before today.
    """
    train_before = train_before or date.today() - timedelta(days=365)
    return classifiers.predict_fx_direction(
        read_histories(spark, data_dir), train_before
    )
