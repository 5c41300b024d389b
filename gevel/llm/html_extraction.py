"""Main-text extraction from HTML using per-host voting on DOM paths.

Each page votes for the tag-and-class path of its highest-scoring container. Votes are counted per host, and a second
pass extracts the text at the top paths. This finds even a short article next to a long sidebar, as long as the host's
other pages use the same path. Hosts and paths are shuffled as hashes, and votes are aggregated map-side, so large hosts
don't cause skew.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    length,
    lower,
    regexp_extract,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from gevel.functions.columns import alias_columns
from gevel.llm.batches import map_batches, slice_text_batches
from gevel.llm.corpus import PAGES, repartition_if_small, text_or_empty
from gevel.llm.outline import OutlineReader
from gevel.operators.joins import lookup_join

# A host may use several templates. A path needs at least two votes and at least this share of the top path's votes.
_MAX_PATHS_PER_HOST = 3
_RUNNER_UP_SHARE = 0.25

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts and user comments are removed. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are separated by a blank line.

    A page with no host, or with none of its host's top paths, falls back to its own highest-scoring container; ties go
    to the first. Null or empty HTML produces empty text. Each row casts its own vote and gets its own result, even if
    its ID is null or duplicated. Pages may have any length and nesting depth; empty input produces empty output.
    """
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    pages_with_host = repartition_if_small(pages).select(
        col("page_id").cast("long"),
        "url",
        *alias_columns(
            text=text_or_empty("html"), host=when(host != "", xxhash64(host))
        ),
    )
    pages_with_paths = lookup_join(
        pages_with_host, _top_paths_per_host(pages_with_host), ["host"], "left"
    ).drop("host")
    texts = map_batches(
        pages_with_paths, _extract, "page_id long, url string, text string"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def _top_paths_per_host(pages_with_host: DataFrame) -> DataFrame:
    """Return the top ``paths`` for each ``host``, in descending order of vote count."""
    votes = map_batches(
        pages_with_host.filter("host IS NOT NULL").select("host", "text"),
        _emit_path_votes,
        "host long, path long",
    )
    vote_counts = (
        votes.filter("path IS NOT NULL")
        .groupBy("host", "path")
        .count()
        .filter("count > 1")
    )
    rank = row_number().over(Window.partitionBy("host").orderBy(desc("count"), "path"))
    top_paths = vote_counts.withColumn("place", rank).filter(
        col("place") <= _MAX_PATHS_PER_HOST
    )
    paths_by_host = top_paths.groupBy("host").agg(
        sort_array(collect_list(struct("place", "count", "path"))).alias("top")
    )
    qualifying_paths = F.filter(
        "top", lambda entry: entry["count"] >= _RUNNER_UP_SHARE * col("top")[0]["count"]
    )
    return paths_by_host.select("host", qualifying_paths["path"].alias("paths"))


def _emit_path_votes(batches):
    reader = OutlineReader()
    for batch in slice_text_batches(batches):
        paths = [reader.read(html).best_path() for html in batch["text"].to_pylist()]
        yield pa.record_batch(
            {"host": batch["host"], "path": pa.array(paths, pa.int64())}
        )


def _extract(batches):
    reader = OutlineReader()
    for batch in slice_text_batches(batches):
        pages = zip(batch["text"].to_pylist(), batch["paths"].to_pylist())
        texts = [reader.read(html).text_at(paths or []) for html, paths in pages]
        yield pa.record_batch(
            {"page_id": batch["page_id"], "url": batch["url"], "text": texts}
        )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages and extract the main text of each."""
    return extract_main_text(PAGES.load(spark, data_dir))
