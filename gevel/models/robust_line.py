"""Per-city least absolute deviations (LAD) regression of price on area, which is robust to misparsed values.

Each iteration bins the sales into cells by area and by residual from the current line, then fits the next line to the
cell means (aggregate and disaggregate; Park and Klabjan, 2016). Residuals within a cell share the same sign, so the
cells give the current line's exact error. The optimal error on the cell means is also a lower bound for any line on the
raw sales. A city converges when its error reaches that bound, typically in the second or third iteration.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, log1p, signum

from gevel.functions.columns import alias_columns
from gevel.operators.evaluation import materialize_as_table
from gevel.operators.joins import broadcast_if_small
from gevel.plans.sales import prepare_sales
from gevel.sources.tables import LISTINGS

_RESULT_COLUMNS = ["city", "sales", "slope", "intercept", "mean_abs_error"]
_ITERATION_SCHEMA = """city string, sales bigint, slope double, intercept double, mean_abs_error double,
           next_slope double, next_intercept double, lower_bound double"""
_INITIAL_RESOLUTION = 16
_EXACT_FIT_TOLERANCE = 1e-6


def fit_robust_lines(sales: DataFrame, tolerance: float = 0.0005) -> DataFrame:
    """Fit a line per city whose mean absolute error is guaranteed to be within relative ``tolerance`` of the optimum."""
    points = sales.select(
        "city", *alias_columns(x="surface_area", y="last_asking_price")
    )
    is_unconverged = (
        col("mean_abs_error")
        > col("lower_bound") * (1 + tolerance) + _EXACT_FIT_TOLERANCE
    )
    active_points = points.select(
        "*", *alias_columns(slope=lit(0.0), intercept=lit(0.0), unit=lit(1.0))
    )
    results, resolution = None, _INITIAL_RESOLUTION
    while True:
        refined = (
            _bin_sales(active_points, resolution)
            .groupBy("city")
            .applyInPandas(_refine_fit, _ITERATION_SCHEMA)
        )
        fits = materialize_as_table(refined, open=count_if(is_unconverged))
        converged = fits.rows.where(~is_unconverged).select(*_RESULT_COLUMNS)
        results = results.union(converged) if results else converged
        if not fits.measures["open"]:
            return results
        next_params = alias_columns(
            slope="next_slope",
            intercept="next_intercept",
            unit=col("lower_bound") / 4 + 1,
        )
        active_points = points.join(
            broadcast_if_small(
                fits.rows.where(is_unconverged).select("city", *next_params), fits.count
            ),
            "city",
        )
        resolution *= 2


def _bin_sales(points: DataFrame, resolution: int) -> DataFrame:
    """Bin sales by residual and area. Log scales keep the cell count independent of row count, and outliers add few cells."""
    residual = col("y") - col("intercept") - col("slope") * col("x")
    residual_bin = signum(residual) * (
        1 + floor(log1p(F.abs(residual) / col("unit")) * resolution)
    )
    area_bin = signum("x") * floor(log1p(F.abs(col("x").cast("double"))) * resolution)
    return points.groupBy(
        "city",
        "slope",
        "intercept",
        *alias_columns(distance=residual_bin, size=area_bin)
    ).agg(
        *alias_columns(
            sales=count("*"),
            x_sum=F.sum("x"),
            y_sum=F.sum("y"),
            smallest=F.min("x"),
            largest=F.max("x"),
        )
    )


def _refine_fit(cells: pd.DataFrame) -> pd.DataFrame:
    if cells["smallest"].min() == cells["largest"].max():
        return pd.DataFrame()
    cells = cells.sort_values(["size", "distance"])
    counts = cells["sales"].to_numpy()
    x = cells["x_sum"].to_numpy() / counts
    y = cells["y_sum"].to_numpy() / counts
    weights = counts / counts.sum()
    current_fit = cells.iloc[:1][["city", "slope", "intercept"]]
    error = weights @ np.abs(
        y - cells["intercept"].iloc[0] - cells["slope"].iloc[0] * x
    )
    slope = _best_slope(x, y, weights)
    intercept, lower_bound = _median_and_error(y - slope * x, weights)
    return current_fit.assign(
        sales=counts.sum(),
        mean_abs_error=error,
        next_slope=slope,
        next_intercept=intercept,
        lower_bound=lower_bound,
    )


def _median_and_error(values: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    order = np.argsort(values)
    median = values[order[np.searchsorted(np.cumsum(weights[order]), 0.5)]]
    return median, weights @ np.abs(values - median)


def _best_slope(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Find the LAD slope by ternary search. The error is convex, and outside the initial bounds it exceeds a flat line's."""
    x_spread = _median_and_error(x, weights)[1]
    y_spread = _median_and_error(y, weights)[1]
    high = 2 * y_spread / x_spread if x_spread else 0.0
    low = -high
    for _ in range(100):
        left = (2 * low + high) / 3
        right = (low + 2 * high) / 3
        if (
            _median_and_error(y - left * x, weights)[1]
            <= _median_and_error(y - right * x, weights)[1]
        ):
            high = right
        else:
            low = left
    return (low + high) / 2


def robust_price_area_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an outlier-robust regression of price on area for each city."""
    return fit_robust_lines(prepare_sales(LISTINGS.load(spark, data_dir)))
