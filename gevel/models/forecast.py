"""Forecast twelve months of sales using a per-city linear trend and multiplicative seasonality shared by all cities."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gevel.functions.columns import alias_columns
from gevel.functions.times import month_index, month_start
from gevel.plans.sales import prepare_sales
from gevel.sources.tables import LISTINGS

HORIZON = 12

# Prior standard deviations of the seasonal effects and the annual trend, as fractions of the level. When the history
# is too short to separate seasonality from trend, these priors determine how much is attributed to each.
_SEASON_SPREAD = 0.2
_TREND_SPREAD = 0.3
_BACKFIT_ITERATIONS = 300


def backtest_forecast(sales: DataFrame) -> DataFrame:
    """Forecast the latest twelve months from the preceding history and return forecasts alongside actual sales.

    Spark aggregates the sales to one count per city and month, and the model is fitted to those counts.
    """
    counts = sales.groupBy("city", month_index(col("sell_date")).alias("month")).agg(
        count("*").alias("sales")
    )
    forecasts = counts.groupBy().applyInPandas(
        _backtest, "city string, month int, sales long, forecast double"
    )
    output_columns = alias_columns(
        sell_month=month_start(col("month")),
        actual_sales="sales",
        forecast_sales=F.round("forecast", 3),
    )
    return forecasts.select("city", *output_columns)


def _backtest(counts: pd.DataFrame) -> pd.DataFrame:
    months = np.arange(counts["month"].min(), counts["month"].max() + 1)
    sales = (
        counts.pivot(index="city", columns="month", values="sales")
        .reindex(columns=months)
        .fillna(0)
    )
    sales = sales[sales.iloc[:, :-HORIZON].sum(axis=1) > 0]
    if sales.empty:
        return pd.DataFrame()
    holdout = sales.iloc[:, -HORIZON:].stack().rename("sales").astype(int).reset_index()
    return holdout.assign(forecast=_forecast(sales.to_numpy()[:, :-HORIZON]).ravel())


def _forecast(history: np.ndarray) -> np.ndarray:
    """Forecast ``HORIZON`` months per row by backfitting trends and seasonal factors, both shrunk toward no effect."""
    num_months = history.shape[1]
    years = (np.arange(num_months + HORIZON) - (num_months - 1) / 2) / 12
    season = np.arange(num_months + HORIZON) % 12
    factors = np.ones(12)
    # The variance of a count scales with its mean, so high-volume cities get a weaker ridge penalty on the trend.
    penalty = np.diag([0, _TREND_SPREAD**-2]) / history.mean(axis=1)[:, None, None]
    for _ in range(_BACKFIT_ITERATIONS):
        design = np.column_stack([factors[season], factors[season] * years])[
            :num_months
        ]
        level, slope = np.linalg.solve(
            design.T @ design + penalty, (history @ design)[..., None]
        ).transpose(1, 0, 2)
        trend = np.maximum(level + slope * years, 0)
        observed, expected = (
            np.bincount(season[:num_months], series[:, :num_months].sum(axis=0), 12)
            for series in (history, trend)
        )
        factors = (observed + _SEASON_SPREAD**-2) / (expected + _SEASON_SPREAD**-2)
    return (trend * factors[season])[:, num_months:]


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each city's monthly sales forecast on the latest twelve months."""
    return backtest_forecast(prepare_sales(LISTINGS.load(spark, data_dir)))
