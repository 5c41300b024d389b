"""Asking price and quick-sale probability models, trained on earlier years and evaluated on the latest year.

Both are regularized linear models on hashed features. Feature hashing needs no vocabulary, so unseen neighborhoods and
missing values contribute nothing, and regularization shrinks locations with little data towards their city.
"""

import logging
import math

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    median,
    percentile_approx,
    size,
    when,
    year,
)

from gevel.functions.columns import alias_columns
from gevel.functions.homes import (
    energy_rank,
    has_unit_price,
    home_type,
    postcode_area,
    unit_price,
)
from gevel.functions.text import squash
from gevel.models.holdout import TEST_DAYS, with_age
from gevel.operators.evaluation import materialize
from gevel.sources.files import Folder, scratch_location
from gevel.sources.tables import LISTINGS

log = logging.getLogger(__name__)

QUICK_SALE_DAYS = 30

# Default outlier thresholds. A unit price this many times above or below the median is treated as a parsing error, as
# is an area, price or room count that differs from its typical value by the feature factor.
OUTLIER_FACTOR = 4.0
FEATURE_OUTLIER_FACTOR = 5.5
# Fallback price in euros per square metre, used when there is no training data.
PRIOR_UNIT_PRICE = 4000.0

_HASHED_FEATURES = 2**15
_ITERATIONS = 30


def value_homes(
    listings: DataFrame,
    output: str,
    misread_factor: float = OUTLIER_FACTOR,
    feature_factor: float = FEATURE_OUTLIER_FACTOR,
) -> DataFrame:
    """Train the asking price model, save it and its test metrics under ``output``, and score the latest year's homes.

    Unit prices more than ``misread_factor`` times above or below the median are excluded from training, and areas more
    than ``feature_factor`` times above or below the typical value are treated as missing. The metrics include both
    outlier counts. Set a factor to infinity to disable its rule.
    """
    homes = with_age(listings.filter(has_unit_price() & isnotnull("sell_date")))
    # Test rows use the effect of the last training quarter, extrapolated by the long-term trend.
    features = _home_features(feature_factor) | {
        "neighborhood": concat_ws(
            "/", squash(col("city")), squash(col("neighborhood"))
        ),
        "postcode_area": postcode_area(),
        "quarter": floor((greatest("age_days", lit(TEST_DAYS)) - TEST_DAYS) / 91).cast(
            "string"
        ),
        "years_ago": least(col("age_days") / 365, lit(30.0)),
    }
    base_columns = alias_columns(
        actual_price="last_asking_price", area="surface_area", label=F.log(unit_price())
    )
    dataset = materialize(
        homes.select(
            "listing_id", "is_test", *base_columns, *alias_columns(**features)
        ),
        training=count_if(~col("is_test")),
        misread_features=count_if(isnull("log_area")),
    )
    train_df = dataset.rows.filter("NOT is_test")
    median_label = (
        _median_label(train_df)
        if dataset.measures["training"]
        else math.log(PRIOR_UNIT_PRICE)
    )
    inliers_df = train_df.filter(
        F.abs(col("label") - median_label) <= math.log(misread_factor)
    )
    outlier_counts = {
        "misread_prices": dataset.measures["training"] - inliers_df.count()
    }
    estimator = LinearRegression(
        solver="l-bfgs", regParam=0.3 / (dataset.measures["training"] + 1)
    )
    model = _fit_and_save(estimator, inliers_df, list(features), [median_label], output)

    predictions_df = model.transform(dataset.rows.filter("is_test"))
    predicted_price = greatest(F.round(col("area") * exp("prediction"), -2), lit(100.0))
    scored = materialize(
        predictions_df.select(
            "listing_id",
            "actual_price",
            "area",
            predicted_price.alias("predicted_price"),
        ),
        model_error=_median_relative_error(col("predicted_price")),
        baseline_error=_median_relative_error(col("area") * math.exp(median_label)),
    )
    _report_errors(
        listings.sparkSession,
        output,
        {"test_rows": scored.count}
        | scored.measures
        | dataset.measures
        | outlier_counts,
    )
    return scored.rows.drop("area")


def rate_quick_sales(
    listings: DataFrame, output: str, feature_factor: float = FEATURE_OUTLIER_FACTOR
) -> DataFrame:
    """Train the quick-sale classifier, save it and its test metrics under ``output``, and score the latest year.

    Areas, prices and room counts more than ``feature_factor`` times above or below their typical value are treated as
    missing. The metrics include the number of these outliers.
    """
    homes = with_age(
        listings.filter("sell_date IS NOT NULL AND sell_duration_days >= 0")
    )
    features = _home_features(feature_factor) | {
        "log_price": _centered_log("last_asking_price", 400_000, feature_factor),
        "log_rooms": _centered_log("total_rooms", 4, feature_factor),
    }
    label = (col("sell_duration_days") <= QUICK_SALE_DAYS).cast("double")
    non_null_count = size(
        array_compact(array("surface_area", "last_asking_price", "total_rooms"))
    )
    dataset = materialize(
        homes.select(
            "listing_id",
            "is_test",
            *alias_columns(label=label, given=non_null_count, **features),
        ),
        misread_features=F.sum("given")
        - count("log_area")
        - count("log_price")
        - count("log_rooms"),
        training=count_if(~col("is_test")),
        quick_share=avg(when(~col("is_test"), col("label"))),
    )
    estimator = LogisticRegression(
        family="binomial", regParam=10 / (dataset.measures["training"] + 1)
    )
    model = _fit_and_save(
        estimator,
        dataset.rows.filter("NOT is_test"),
        list(features),
        [0.0, 1.0],
        output,
    )

    predictions_df = model.transform(dataset.rows.filter("is_test"))
    scored = materialize(
        predictions_df.select(
            "listing_id",
            "label",
            F.round(vector_to_array("probability")[1], 4).alias("probability"),
        ),
        model_error=avg((col("probability") - col("label")) ** 2),
        baseline_error=avg((lit(dataset.measures["quick_share"]) - col("label")) ** 2),
    )
    _report_errors(
        listings.sparkSession,
        output,
        {"test_rows": scored.count} | scored.measures | dataset.measures,
    )
    return scored.rows.select(
        "listing_id", (col("label") == 1).alias("sold_quickly"), "probability"
    )


def _home_features(feature_factor: float) -> dict[str, Column]:
    """Return the features known at listing time. Numeric ones are centered, so a missing value counts as typical."""
    return {
        "town": squash(col("city")),
        "kind": squash(home_type()),
        "energy": (energy_rank() - 7) / 2,
        "built": (
            greatest(year("building_year"), when(isnotnull("building_year"), 1900))
            - 1970
        )
        / 50,
        "log_area": _centered_log("surface_area", 100, feature_factor),
    }


def _centered_log(column: str, typical_value: int, outlier_factor: float) -> Column:
    """Return the scaled log ratio of a column to its typical value, or null for outliers."""
    log_ratio = F.log(col(column) / typical_value)
    return when(F.abs(log_ratio) <= math.log(outlier_factor), 2 * log_ratio)


def _median_label(train_df: DataFrame) -> float:
    """Return the median label, exact to three decimals.

    Rounding keeps the cardinality low, and the result doesn't depend on row order.
    """
    return train_df.agg(median(F.round("label", 3))).first()[0]


def _median_relative_error(predicted_price: Column) -> Column:
    return percentile_approx(F.abs(predicted_price / col("actual_price") - 1), 0.5)


def _fit_and_save(
    estimator: Estimator,
    train_df: DataFrame,
    feature_columns: list[str],
    prior_labels: list[float],
    output: str,
) -> PipelineModel:
    """Fit the pipeline, save it under ``output``, and return the reloaded model.

    The prior labels are added as training rows so that fitting succeeds on an empty training set.
    """
    prior_df = train_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(prior_labels)).alias("label")
    )
    hasher = FeatureHasher(
        inputCols=feature_columns, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    pipeline = Pipeline(
        stages=[hasher, estimator.setParams(maxIter=_ITERATIONS, standardization=False)]
    )
    pipeline.fit(train_df.unionByName(prior_df, allowMissingColumns=True)).save(
        f"{output}/model"
    )
    return PipelineModel.load(f"{output}/model")


def _report_errors(spark: SparkSession, output: str, metrics: dict) -> None:
    Folder(spark, output).write_json("test_errors.json", metrics)
    log.info("test errors of the model in %s: %s", output, metrics)


def predict_asking_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier sales and predict asking prices for the latest year's homes."""
    return value_homes(
        LISTINGS.load(spark, data_dir), scratch_location(spark, "price-model")
    )


def predict_quick_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier sales and predict the probability of selling within 30 days for the latest year's homes."""
    return rate_quick_sales(
        LISTINGS.load(spark, data_dir), scratch_location(spark, "quick-sale-model")
    )
