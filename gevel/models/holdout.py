"""Time-based train/test split: models are trained on earlier sales and evaluated on the latest year."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_date

TEST_DAYS = 365


def with_age(listings: DataFrame) -> DataFrame:
    """Add ``age_days`` (days before the latest sale) and ``is_test``, which is false when the sale date is null."""
    latest_sale_day = listings.agg(F.max(unix_date("sell_date"))).first()[0]
    age_days = lit(latest_sale_day).cast("int") - unix_date("sell_date")
    return listings.withColumns(
        {"age_days": age_days, "is_test": (age_days < TEST_DAYS).eqNullSafe(True)}
    )
