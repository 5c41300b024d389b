"""Decode messages from the link queue (crawlers to scrapers) and the data queue (scrapers to the writer)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gevel import site
from gevel.functions.payloads import decode_object
from gevel.functions.urls import to_absolute_url, listing_id_of
from gevel.operators.evaluation import pushdown_barrier
from gevel.sources.tables import LINK_QUEUE


def decode(messages: DataFrame, *fields: str) -> DataFrame:
    """Add a ``record`` column with the given payload fields (default: all), or null if the payload is not a JSON object."""
    return pushdown_barrier(
        messages.withColumn("record", decode_object(col("payload"), *fields))
    )


def decode_links(messages: DataFrame, host: str = site.HOST) -> DataFrame:
    """Add each link message's ``state`` (ok, no_url or bad_json), ``sender``, ``area``, ``link`` and absolute ``url``."""
    record = col("record")
    link = record["url"]
    decoded_columns = {
        "state": when(record.isNull(), "bad_json")
        .when(link.isNull(), "no_url")
        .otherwise("ok"),
        "sender": record["sender"],
        "area": record["area"],
        "link": link,
        "url": to_absolute_url(link, host),
    }
    return (
        decode(messages, "sender", "url", "area")
        .withColumns(decoded_columns)
        .drop("record")
    )


def pushed_urls(messages: DataFrame) -> DataFrame:
    """Return ``seq``, ``pushed_at`` and the raw ``url`` field, dropping messages without a URL."""
    return (
        decode(messages, "url")
        .select("seq", "pushed_at", "record.url")
        .dropna(subset="url")
    )


def pushed_links(link_queue: DataFrame, host: str = site.HOST) -> DataFrame:
    """Return ``pushed_urls`` with absolute URLs, so they can be matched against page and record URLs."""
    return pushed_urls(link_queue).withColumn("url", to_absolute_url(col("url"), host))


def decode_link_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link queue as typed rows, with invalid messages flagged in ``state``."""
    links = decode_links(LINK_QUEUE.load(spark, data_dir))
    return links.select(
        "seq",
        "state",
        "sender",
        "area",
        "url",
        listing_id_of(col("url")).alias("listing_id"),
    )
