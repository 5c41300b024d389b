"""Price indices that control for changes in the mix of homes sold.

Both indices are least-squares fits with one level per period. Spark aggregates the sales into the normal equations,
whose size depends only on the number of periods, and these are solved exactly.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    date_sub,
    isnotnull,
    log,
    struct,
    trunc,
)

from gevel.functions.columns import alias_columns
from gevel.functions.homes import has_unit_price, unit_price
from gevel.functions.times import month_index, month_start
from gevel.plans.resales import pair_repeat_sales
from gevel.plans.sales import prepare_sales
from gevel.sources.tables import LISTINGS

# Additive terms of the normal equations. Diagonal terms also hold the right-hand side and the period's sample size.
_TERM_SCHEMA = (
    "market string, period int, other int, weight double, target double, size bigint"
)


def index_repeat_sales(pairs: DataFrame) -> DataFrame:
    """Fit a quarterly index to the log price changes of repeat-sale pairs, with the earliest quarter as base 100."""
    purchase_quarter = month_index(trunc(date_sub("sell_date", "held_days"), "quarter"))
    sale_quarter = month_index(trunc("sell_date", "quarter"))
    price_changes = (
        pairs.groupBy(*alias_columns(bought=purchase_quarter, sold=sale_quarter))
        .agg(*alias_columns(pairs=count("*"), change=F.sum(log("price_ratio"))))
        .where("bought != sold")
    )
    terms = price_changes.selectExpr(
        "'all' AS market",
        """stack(4, bought, bought, pairs, -change, pairs,
                    bought, sold, -pairs, 0D, 0L,
                    sold, bought, -pairs, 0D, 0L,
                    sold, sold, pairs, change, pairs) AS (period, other, weight, target, size)""",
    )
    levels = _solve_price_index(terms, choose_base=lambda sizes: 0)
    return levels.select(
        *alias_columns(quarter_start=month_start(col("period")), pairs="size"),
        "price_index",
    )


def index_by_neighborhood(sales: DataFrame) -> DataFrame:
    """Fit a monthly unit price index per city with neighborhood fixed effects. The highest-volume month is base 100."""
    monthly_stats = (
        sales.where(has_unit_price() & isnotnull("neighborhood"))
        .groupBy("city", "neighborhood", month_index(col("sell_date")).alias("month"))
        .agg(*alias_columns(sales=count("*"), log_sum=F.sum(log(unit_price()))))
    )
    # One row per neighborhood. The collected list is bounded at one entry per calendar month.
    entries = collect_list(struct("month", "sales", "log_sum"))
    series = monthly_stats.groupBy("city", "neighborhood").agg(entries.alias("by"))
    terms = series.select("city", "by.month", "by.sales", "by.log_sum").mapInPandas(
        _neighborhood_terms, _TERM_SCHEMA
    )
    levels = _solve_price_index(terms, choose_base=np.argmax)
    return levels.select(
        *alias_columns(
            city="market", sell_month=month_start(col("period")), sales="size"
        ),
        "price_index",
    )


def _neighborhood_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Yield each batch's terms of the monthly normal equations after eliminating the neighborhood fixed effects."""
    for batch in batches:
        for city, neighborhoods in batch.groupby("city"):
            months, col_idx = np.unique(
                np.concatenate(neighborhoods["month"].values), return_inverse=True
            )
            row_idx = np.repeat(
                np.arange(len(neighborhoods)), neighborhoods["month"].map(len)
            )
            counts, log_sums = np.zeros((2, len(neighborhoods), len(months)))
            counts[row_idx, col_idx] = np.concatenate(neighborhoods["sales"].values)
            log_sums[row_idx, col_idx] = np.concatenate(neighborhoods["log_sum"].values)

            sizes = np.diag(counts.sum(axis=0))
            shares = counts / counts.sum(axis=1, keepdims=True)
            overlap = shares.T @ counts
            targets = np.diag(log_sums.sum(axis=0) - shares.T @ log_sums.sum(axis=1))
            nonzero = np.nonzero(overlap)
            terms = {
                "weight": (sizes - overlap)[nonzero],
                "target": targets[nonzero],
                "size": sizes[nonzero].astype("int64"),
            }
            yield pd.DataFrame(
                {
                    "market": city,
                    "period": months[nonzero[0]],
                    "other": months[nonzero[1]],
                    **terms,
                }
            )


def _solve_price_index(
    terms: DataFrame, choose_base: Callable[[np.ndarray], int]
) -> DataFrame:
    """Solve for ``price_index`` per market and period. Periods outside the base period's connected component get null."""

    def solve_market(market_terms: pd.DataFrame) -> pd.DataFrame:
        periods = market_terms[
            market_terms["period"] == market_terms["other"]
        ].sort_values("period")
        weights = (
            market_terms.pivot(index="period", columns="other", values="weight")
            .fillna(0)
            .to_numpy(float)
        )
        base_idx = choose_base(periods["size"].to_numpy())

        connected = np.arange(len(periods)) == base_idx
        while (frontier := weights[connected].any(axis=0) & ~connected).any():
            connected |= frontier
        connected[base_idx] = False

        log_levels = np.full(len(periods), np.nan)
        log_levels[base_idx] = 0
        log_levels[connected] = np.linalg.solve(
            weights[connected][:, connected], periods["target"].to_numpy()[connected]
        )
        return periods[["market", "period", "size"]].assign(
            price_index=100 * np.exp(log_levels)
        )

    sums = (F.sum(column).alias(column) for column in ("weight", "target", "size"))
    equations = terms.groupBy("market", "period", "other").agg(*sums).groupBy("market")
    return equations.applyInPandas(
        solve_market, "market string, period int, size bigint, price_index double"
    )


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a quarterly house price index from homes that sold more than once."""
    return index_repeat_sales(pair_repeat_sales(LISTINGS.load(spark, data_dir)))


def mix_adjusted_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly price trend, adjusted for changes in the neighborhood mix of sales."""
    return index_by_neighborhood(prepare_sales(LISTINGS.load(spark, data_dir)))
