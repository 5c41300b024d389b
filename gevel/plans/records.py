"""Validate, parse and profile raw records. Parsing into typed columns requires no shuffle or Python UDFs."""

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lit,
    map_entries,
    map_filter,
    map_keys,
    row_number,
    struct,
    to_json,
    when,
)

from gevel.functions import dutch
from gevel.functions.columns import let, alias_columns
from gevel.functions.payloads import decode_object
from gevel.functions.text import digits_as_int
from gevel.functions.times import parse_stamp
from gevel.operators.evaluation import pushdown_barrier, materialize, ensure_parallelism
from gevel.plans.queues import decode
from gevel.sources.store import Store
from gevel.sources.tables import DATA_QUEUE, LISTINGS, Table

QUARANTINE = Table.declare(
    "quarantine",
    seq="bigint",
    listing_id="string",
    reason="string",
    field="string",
    payload="string",
)

MISSING_INPUT, TRANSFORM_ERROR, INVALID_OUTPUT = REASONS = (
    "missing_input",
    "transform_error",
    "invalid_output",
)

# Required input labels. A record that lacks any of them is rejected before parse errors are considered.
REQUIRED_LABELS = ("listing_id", "url", "scraped_at", "Postcode")

# Additional columns that must be non-null after parsing, in error reporting order.
REQUIRED_COLUMNS = (
    "title",
    "last_asking_price",
    "surface_area",
    "total_rooms",
    "listing_type",
    "sell_date",
    "offer_since",
    "neighborhood",
    "energy_label",
)

# Labels that are parsed into columns, followed by labels that only duplicate a column. All others go into misc_data.
TYPED_LABELS = (
    "listing_id",
    "url",
    "scraped_at",
    "Titel",
    "Postcode",
    "Buurt",
    "Laatste vraagprijs",
    "Gebruiksoppervlakten",
    "Aantal kamers",
    "Soort appartement",
    "Soort woonhuis",
    "Verkoopdatum",
    "Aangeboden sinds",
    "Energielabel",
    "Bouwjaar",
)
REDUNDANT_LABELS = ("Looptijd", "postcode", "city")


def validate_records(df: DataFrame, record: Column) -> DataFrame:
    """Parse a label map into listing columns and add the ``reason`` and ``field`` of the first validation error, if any.

    The unparsed values remain available in the ``raw`` struct, which is null when the record is null.
    """
    parsed = pushdown_barrier(
        df.withColumn("raw", let(record, _extract_labels))
    ).withColumns(_typed_columns())
    return (
        pushdown_barrier(parsed)
        .select("*", inline_outer(_first_failure()))
        .withColumn("sell_duration_days", datediff("sell_date", "offer_since"))
        .withColumn("misc_data", to_json("raw.others"))
    )


def validate_messages(data_queue: DataFrame) -> DataFrame:
    """Decode queue message payloads and validate them with ``validate_records``."""
    return validate_records(
        ensure_parallelism(data_queue), decode_object(col("payload"))
    )


def filter_valid_records(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter("reason IS NULL")


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter("reason IS NOT NULL")


def _extract_labels(record: Column) -> Column:
    """Do all map lookups in one expression, as they are several times cheaper before Spark serializes the map to a row."""
    fields = alias_columns(
        **{name: record[name] for name in TYPED_LABELS},
        null_labels=map_keys(map_filter(record, lambda _, value: value.isNull())),
        others=map_filter(
            record, lambda name, _: ~name.isin(*TYPED_LABELS, *REDUNDANT_LABELS)
        ),
    )
    return when(record.isNotNull(), struct(*fields))


def _label_value(name: str) -> Column:
    return col("raw")[name]


def _has_label(name: str) -> Column:
    return _label_value(name).isNotNull() | array_contains("raw.null_labels", name)


@cache
def _typed_columns() -> dict[str, Column]:
    house_type = _label_value("Soort woonhuis")
    apartment_type = _label_value("Soort appartement")
    return {
        "listing_id": _label_value("listing_id"),
        "title": _label_value("Titel"),
        "last_asking_price": digits_as_int(_label_value("Laatste vraagprijs")),
        "surface_area": digits_as_int(_label_value("Gebruiksoppervlakten")),
        "bedrooms": dutch.bedroom_digits(_label_value("Aantal kamers")).try_cast("int"),
        "total_rooms": dutch.room_digits(_label_value("Aantal kamers")).try_cast("int"),
        "listing_type": when(_has_label("Soort woonhuis"), house_type).otherwise(
            apartment_type
        ),
        "sell_date": dutch.written_date(_label_value("Verkoopdatum")),
        "offer_since": dutch.written_date(_label_value("Aangeboden sinds")),
        "city": dutch.city(_label_value("Postcode")),
        "postcode": dutch.postcode(_label_value("Postcode")),
        "neighborhood": _label_value("Buurt"),
        "energy_label": _label_value("Energielabel"),
        "building_year": dutch.new_years_day(_label_value("Bouwjaar")),
        "scraped_at": parse_stamp(_label_value("scraped_at")),
        "url": _label_value("url"),
    }


def _parse_failure_conditions() -> dict[str, Column]:
    """Map each parsed label to its parse failure condition, in error reporting order."""
    raw_rooms = _label_value("Aantal kamers")
    rooms_overflow = isnull("total_rooms") & dutch.room_digits(raw_rooms).isNotNull()
    bedrooms_overflow = isnull("bedrooms") & dutch.bedroom_digits(raw_rooms).isNotNull()
    return {
        "Aantal kamers": raw_rooms.isNull() | rooms_overflow | bedrooms_overflow,
        "Postcode": isnull("city"),
        "Laatste vraagprijs": isnull("last_asking_price"),
        "Gebruiksoppervlakten": isnull("surface_area"),
        "Verkoopdatum": isnull("sell_date"),
        "Aangeboden sinds": isnull("offer_since"),
        "Bouwjaar": _label_value("Bouwjaar").isNull(),
        "scraped_at": isnull("scraped_at"),
    }


@cache
def _first_failure() -> Column:
    rules = [
        (isnull("raw"), TRANSFORM_ERROR, "payload"),
        *(
            (_label_value(name).isNull(), MISSING_INPUT, name)
            for name in REQUIRED_LABELS
        ),
        *(
            (condition & _has_label(name), TRANSFORM_ERROR, name)
            for name, condition in _parse_failure_conditions().items()
        ),
        *((isnull(column), INVALID_OUTPUT, column) for column in REQUIRED_COLUMNS),
    ]
    errors = (
        when(condition, struct(*alias_columns(reason=lit(reason), field=lit(field))))
        for condition, reason, field in rules
    )
    return array(coalesce(*errors))


def rank_unparsed_values(validated: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` unparseable raw values per label, ranked by number of rejected messages."""
    parse_failures = validated.filter(
        (col("reason") == TRANSFORM_ERROR) & isnotnull("raw")
    )
    raw_value = coalesce(
        *(when(col("field") == name, _label_value(name)) for name in TYPED_LABELS)
    )
    counts = parse_failures.groupBy("field", raw_value.alias("raw_value")).agg(
        *alias_columns(messages=count("*"), listings=count_distinct("listing_id"))
    )
    rank = row_number().over(
        Window.partitionBy("field").orderBy(desc("messages"), "raw_value")
    )
    ranked = counts.select(
        "field", rank.alias("value_rank"), "raw_value", "messages", "listings"
    )
    return ranked.filter(col("value_rank") <= top_n)


def profile_labels(data_queue: DataFrame) -> DataFrame:
    """Compute the count and share of records containing each label per day, alongside the previous day's share."""
    # Append a null sentinel entry to each record so that daily record totals are computed in the same pass.
    entries = concat(map_entries("record"), array(lit(None)))
    counts = materialize(
        decode(ensure_parallelism(data_queue))
        .select(col("pushed_at").cast("date").alias("day"), inline(entries))
        .groupBy("day", col("key").alias("label"))
        .agg(*alias_columns(records=count("*"), null_values=count_if(isnull("value"))))
    ).rows
    daily_totals = counts.filter("label IS NULL").select(
        "day", col("records").alias("all_records")
    )
    next_day_defaults = daily_totals.select(
        date_add("day", 1).alias("day"), lit(0.0).alias("if_absent")
    )

    label_window = Window.partitionBy("label").orderBy("day")
    previous_coverage = when(
        lag("day").over(label_window) == date_sub("day", 1),
        lag("coverage").over(label_window),
    )
    return (
        counts.filter("label IS NOT NULL")
        .join(daily_totals.join(next_day_defaults, "day", "left"), "day")
        .withColumn("coverage", col("records") / col("all_records"))
        .withColumns(
            {
                "previous_coverage": coalesce(previous_coverage, "if_absent"),
                "first_day": F.min("day").over(label_window),
            }
        )
        .drop("all_records", "if_absent")
    )


def normalize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid record in the data queue as a typed listing row."""
    return filter_valid_records(
        validate_messages(DATA_QUEUE.load(spark, data_dir))
    ).select("seq", *LISTINGS.columns)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records that the writer rejects and return the failure reason and field for each."""
    invalid_records = rejected(validate_messages(DATA_QUEUE.load(spark, data_dir)))
    return (
        Store.scratch(spark, "quarantine")
        .seed(QUARANTINE, invalid_records)
        .read(QUARANTINE)
        .drop("payload")
    )


def leftover_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ``misc_data`` entry of each valid record, i.e. per label without a dedicated column."""
    valid_records = filter_valid_records(
        validate_messages(DATA_QUEUE.load(spark, data_dir))
    )
    entries = valid_records.select(
        "seq", "listing_id", explode("raw.others").alias("label", "value")
    )
    return entries.select("seq", "label", "listing_id", "value")


def unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that most often fail to parse, to help prioritize parser improvements."""
    return rank_unparsed_values(validate_messages(DATA_QUEUE.load(spark, data_dir)))


def label_coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily label coverage to detect schema drift: labels that the site adds, renames or drops."""
    return profile_labels(DATA_QUEUE.load(spark, data_dir))
