"""Write WARC archives and read them in parallel using boundary-chain verification.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. Each task therefore lists
every *candidate* record in its byte range along with its successor's offset. The real records are those reachable from
the start of the file, which pointer jumping finds in O(log n) steps, where n is the number of ranges in the largest
file. Only offsets are shuffled.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    explode,
    format_string,
    isnotnull,
    length,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    raise_error,
    regexp_replace,
    replace,
    sequence,
    sha1,
    sha2,
    substring,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gevel.functions.columns import let, alias_columns
from gevel.llm.batches import map_batches
from gevel.llm.corpus import PAGES, repartition_if_small
from gevel.llm.warc_files import Archive, WarcRecord, write_records
from gevel.operators.bloom import split_by_bloom_filter
from gevel.operators.evaluation import materialize_with_size, materialize_as_table
from gevel.operators.joins import broadcast_or_salted_join, salted_join
from gevel.sources.files import Folder, scratch_location

DAMAGED = "damaged"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
# The base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_BASE32_DIGITS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)
_BATCH_BYTES = 4 << 20
_SHORTEST_RANGE = 256 << 10
_LONGEST_RANGE = 128 << 20
_RANGES_PER_CORE = 3

_CANDIDATE_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "successor": pa.int64(),
        "exit": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compress: bool = True,
) -> None:
    """Write one WARC 1.1 record per row, with ``html`` as the payload, to a new directory of .warc.gz or .warc files.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is written as a
    response and the rest as revisits that refer to it. The ID is stored in the Page-ID header field. Failed or retried
    tasks leave no partial or duplicate records, and a _SUCCESS marker is written on completion.

    Null html becomes an empty payload. A null ID sorts lowest and omits the Page-ID field, a null ``url`` becomes
    about:blank, and line breaks in URLs are escaped. Rows with the same ID and payload produce duplicate records.
    Payloads may have any length and content. Empty input produces no archive files.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests is vulnerable to collisions.
    payloads = repartition_if_small(pages).select(
        "page_id", "url", *alias_columns(payload=payload, content=sha2(payload, 256))
    )
    record = _serialize_record(date or datetime.now(UTC)).alias("record")
    _publish(
        _with_original_ids(payloads, min_revisit_bytes).select(record),
        location,
        compress,
    )


def _publish(records: DataFrame, location: str, compress: bool) -> None:
    """Write one staging file per task attempt, then commit only those from attempts Spark reports as successful."""
    folder = Folder(records.sparkSession, location)
    if folder.has(""):
        raise FileExistsError(f"{location} exists already")

    with folder.draft() as staging_dir:
        staging_path = f"{folder.full_name()}/{staging_dir}"

        def write_partition(batches):
            partition_records = (
                record for batch in batches for record in batch["record"].to_pylist()
            )
            if first_record := next(partition_records, None):
                file_name = f"part-{uuid.uuid4().hex}.warc{'.gz' if compress else ''}"
                write_records(
                    f"{staging_path}/{file_name}",
                    chain([first_record], partition_records),
                    compress,
                )
                yield pa.record_batch({"name": [file_name]})

        staged_files = map_batches(records, write_partition, "name string").collect()
        for (file_name,) in staged_files:
            folder.rename(f"{staging_dir}/{file_name}", file_name)
    folder.write_json("_SUCCESS", {"files": len(staged_files)})


def _with_original_ids(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the largest ``page_id`` per duplicated ``content`` hash; null for unique or small payloads."""
    by_content = payloads.where(length("payload") >= min_bytes).groupBy("content")
    content_stats = by_content.agg(
        *alias_columns(original=F.max("page_id"), pages=count("*"))
    )
    originals = materialize_with_size(content_stats.where("pages > 1").drop("pages"))
    possible_duplicates, unmatched = split_by_bloom_filter(
        payloads, originals.rows.select("content"), originals.weight
    )
    joined = broadcast_or_salted_join(
        possible_duplicates, originals.rows, originals.weight, ["content"], "left"
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def _serialize_record(date: datetime) -> Column:
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page_id"))
    http_header = concat(lit(_HTTP_HEAD), length("payload"), lit("\r\n\r\n"))
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha1:"), payload_digest(col("payload"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Page-ID": col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header) + length(body),
    }
    warc_header = concat_ws(
        "\r\n",
        lit("WARC/1.1"),
        *(concat(lit(f"{name}: "), value) for name, value in fields.items()),
    )
    return concat(
        concat(warc_header, lit("\r\n\r\n"), http_header).cast("binary"), body
    )


def _record_id(page_id_col: str) -> Column:
    """Build a deterministic, name-based UUID so that a revisit can reference its response without a lookup."""
    hex_digest = md5(concat_ws(":", "content", page_id_col))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 in uppercase base32. Every ten hex digits encode to eight base32 characters."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(hex_digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return translate(concat(*chunks), *_BASE32_DIGITS)

    return let(sha1(payload), hex_to_base32)


def read_archives(
    spark: SparkSession, location: str, range_bytes: int | None = None
) -> DataFrame:
    """Read all WARC records at ``location`` in byte ranges of ``range_bytes``, sized by default to use all cores.

    Returns ``path``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, and the ``payload``
    without HTTP headers. Files may be uncompressed or gzipped per record. If a file's record chain breaks before EOF, a
    row of type 'damaged' marks the offset and the rest of the file is ignored. Empty files and directories yield no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(location)
        .select("path", "length")
        .where("length > 0")
    )
    if range_bytes is None:
        bytes_per_core = (
            files.agg(F.sum("length")).first()[0] or 0
        ) // spark.sparkContext.defaultParallelism
        range_bytes = min(
            max(bytes_per_core // _RANGES_PER_CORE, _SHORTEST_RANGE), _LONGEST_RANGE
        )
    ranges = materialize_as_table(
        files.select(
            "path",
            explode(sequence(lit(0), col("length") - 1, lit(range_bytes))).alias(
                "start"
            ),
        ),
        last_start=F.max("start"),
    )
    num_partitions = max(ranges.count, 1)

    def scan_ranges(batches):
        for batch in batches:
            for byte_range in batch.to_pylist():
                yield _scan_candidates(
                    byte_range["path"],
                    byte_range["start"],
                    byte_range["start"] + range_bytes,
                )

    def read_ranges(batches):
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_record_batches(
                    entry["path"], entry["offset"], entry["exit"]
                )

    candidates = materialize_as_table(
        ranges.rows.repartition(num_partitions).mapInArrow(
            scan_ranges, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    entries = _reachable_entries(
        candidates.rows, most_hops=(ranges.measures["last_start"] or 0) // range_bytes
    )
    return entries.repartition(num_partitions).mapInArrow(
        read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def _scan_candidates(path: str, start: int, end: int) -> pa.RecordBatch:
    """List a byte range's candidates with their ``successor`` and ``exit``, where the chain leaves the range or breaks."""
    with Archive(path) as archive:
        parsed = (
            (offset, archive.record_at(offset, skip_block=True))
            for offset in archive.magic_offsets(start, end)
        )
        successors = {offset: record.successor for offset, record in parsed if record}
    exits = {}
    for offset, successor in reversed(successors.items()):
        exits[offset] = exits.get(successor, successor)
    if start == 0:
        exits.setdefault(0, 0)
    rows = [
        {
            "path": path,
            "offset": position,
            "successor": successors.get(position),
            "exit": exits[position],
        }
        for position in exits
    ]
    return pa.RecordBatch.from_pylist(rows, _CANDIDATE_SCHEMA)


def _reachable_entries(candidates: DataFrame, most_hops: int) -> DataFrame:
    """Find each range's entry point reachable from the start of its file. Each iteration doubles the jump distance."""
    exits = candidates.select(
        "path", explode(array("exit", lit(0))).alias("offset")
    ).distinct()
    entries = candidates.join(exits, ["path", "offset"])
    nodes = entries.select(
        "path",
        "offset",
        "exit",
        *alias_columns(jump="exit", reached=col("offset") == 0),
    )
    for _ in range(most_hops.bit_length()):
        nodes = materialize_as_table(nodes).rows
        jump_targets = (
            nodes.where("reached")
            .select("path", *alias_columns(offset="jump", landed=lit(True)))
            .distinct()
        )
        next_jumps = nodes.select("path", *alias_columns(jump="offset", further="jump"))
        joined = nodes.join(jump_targets, ["path", "offset"], "left").join(
            next_jumps, ["path", "jump"], "left"
        )
        is_reached = col("reached") | isnotnull("landed")
        nodes = joined.select(
            "path", "offset", "exit", *alias_columns(jump="further", reached=is_reached)
        )
    return nodes.where("reached").select("path", "offset", "exit")


def _read_record_batches(path: str, offset: int, end: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    with Archive(path) as archive:
        while offset < end:
            record = archive.record_at(offset)
            header = {
                "record_type": record.fields.get("warc-type"),
                "fields": record.fields,
            }
            rows.append(
                {"path": path, "offset": offset, "payload": _extract_payload(record)}
                | header
            )
            # A decompressed block can be 1000x its size on disk, so count the larger of the two.
            buffered_bytes += max(len(record.block), record.successor - offset)
            offset = record.successor
            if buffered_bytes > _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        if end < archive.size and not archive.record_at(end, skip_block=True):
            rows.append({"path": path, "offset": end, "record_type": DAMAGED})
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _extract_payload(record: WarcRecord) -> bytes:
    is_http = (
        record.fields.get("content-type", "").lower().startswith("application/http")
    )
    return record.block.partition(b"\r\n\r\n")[2] if is_http else record.block


def pages_of(records: DataFrame) -> DataFrame:
    """Convert response records to pages, decoding payloads as UTF-8. Revisits are duplicates and are dropped.

    A record without a numeric Page-ID gets a hash of its path and offset as ``page_id``. A 'damaged' row raises an error
    to prevent silently losing the pages after it; filter out those rows first for a best-effort read.
    """
    record_type = col("record_type")
    fields = col("fields")
    corruption_error = raise_error(
        format_string("%s is damaged at byte %d", "path", "offset")
    )
    page_columns = alias_columns(
        page_id=coalesce(
            fields["page-id"].try_cast("long"), xxhash64("path", "offset")
        ),
        url=fields["warc-target-uri"],
        html=make_valid_utf8(col("payload").cast("string")),
    )
    return records.where(
        when(record_type == DAMAGED, corruption_error).otherwise(
            record_type == "response"
        )
    ).select(*page_columns)


def describe_pages(records: DataFrame) -> DataFrame:
    """Compute the size and digest of each record's payload as read. Revisits use those of the referenced response."""
    fields = col("fields")
    payload = col("payload")
    summary_columns = alias_columns(
        page_id=fields["page-id"].try_cast("long"),
        payload_bytes=length(payload).cast("long"),
        payload_digest=payload_digest(payload),
        response_id=coalesce(fields["warc-refers-to"], fields["warc-record-id"]),
    )
    summaries = materialize_as_table(
        records.select("record_type", *summary_columns)
    ).rows
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = (
        summaries.where(~is_revisit)
        .drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    revisits = summaries.where(is_revisit).drop("payload_bytes", "payload_digest")
    resolved_revisits = salted_join(revisits, responses, ["response_id"], "left")
    all_records = resolved_revisits.unionByName(
        summaries.where(~is_revisit), allowMissingColumns=True
    )
    return all_records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC archives and summarize the records read back."""
    location = scratch_location(spark, "archives")
    write_archives(PAGES.load(spark, data_dir), location)
    return describe_pages(read_archives(spark, location))
