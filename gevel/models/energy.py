"""Impute the energy class of listings without a usable label.

Construction year is the main predictor. The imputed value is the median class of the most specific peer group with
enough labeled homes; the median minimizes the expected absolute error, measured in classes.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    median,
    when,
)

from gevel.functions.columns import alias_columns
from gevel.functions.homes import ENERGY_CLASSES, energy_rank, home_type
from gevel.functions.text import squash
from gevel.models.holdout import with_age
from gevel.operators.evaluation import materialize
from gevel.operators.joins import broadcast_if_small
from gevel.sources.tables import LISTINGS

MIN_GROUP_SIZE = 15

# Earlier construction years are clamped to this one, since those homes predate all insulation standards.
_OLDEST_YEAR = 1900
_GLOBAL_GROUP = "everyone"


def _peer_groups() -> dict[str, Column]:
    """Build a home's peer group keys, most specific first. A key is null if any of its features is missing."""
    year = when(
        isnotnull("building_year"), greatest(F.year("building_year"), lit(_OLDEST_YEAR))
    )
    features_by_group = {
        "years_and_kind": [floor(year / 2), squash(home_type())],
        "years": [floor(year / 2)],
        "decade": [floor(year / 10)],
        "neighborhood": [squash(col("city")), squash(col("neighborhood"))],
        "city": [squash(col("city"))],
    }
    return {
        name: concat(
            lit(name),
            *(concat(lit(" "), feature.cast("string")) for feature in features),
        )
        for name, features in features_by_group.items()
    }


def estimate_energy_ranks(listings: DataFrame) -> DataFrame:
    """Predict energy ranks for unlabeled listings (role 'unknown') and the latest year's labeled ones (role 'test')."""
    group_keys = _peer_groups()
    role = when(isnull("known_rank"), "unknown").when(col("is_test"), "test")
    homes = with_age(listings).withColumn("known_rank", energy_rank())
    homes = homes.select(
        "listing_id", role.alias("role"), "known_rank", *alias_columns(**group_keys)
    )

    # An exact median is cheap here: with only eleven classes, it needs eleven counters per group.
    medians = materialize(
        homes.filter("role IS NULL")
        .select(
            explode(array(*group_keys, lit(_GLOBAL_GROUP))).alias("peers"), "known_rank"
        )
        .groupBy("peers")
        .agg(
            *alias_columns(
                rank=F.round(median("known_rank")).cast("int"), size=count("*")
            )
        )
        .filter((col("size") >= MIN_GROUP_SIZE) | (col("peers") == _GLOBAL_GROUP))
        .drop("size"),
        overall=F.max(when(col("peers") == _GLOBAL_GROUP, col("rank"))),
    )
    estimates = homes.filter("role IS NOT NULL")
    for name in group_keys:
        estimates = estimates.join(
            broadcast_if_small(medians.rows.toDF(name, f"by_{name}"), medians.count),
            name,
            "left",
        )
    default_rank = (len(ENERGY_CLASSES) + 1) // 2
    predicted_rank = coalesce(
        *(f"by_{name}" for name in group_keys),
        lit(medians.measures["overall"] or default_rank),
    )
    return estimates.select(
        "listing_id", "role", "known_rank", predicted_rank.alias("predicted_rank")
    )


def impute_energy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the energy class of listings excluded from the label chart, and also predict it for a labeled holdout."""
    return estimate_energy_ranks(LISTINGS.load(spark, data_dir))
