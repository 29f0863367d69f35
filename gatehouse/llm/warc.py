"""Write pages to WARC archives and read them back, reassembling segmented records.

An oversized record is stored as a first segment plus continuation records, which may be spread across files in
any order. The reader groups them by origin record id, sorts them by segment number, validates the total length
and decodes HTTP chunked transfer encoding. Only segments are shuffled. All files are read and written with Spark's
built-in data sources, so archives can use any storage backend and task retries leave no partial output.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    arrow_udf,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    map_contains_key,
    max_by,
    min_by,
    regexp_replace,
    sequence,
    sha1,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gatehouse.llm.warc_format import (
    BLANK_LINE,
    chunked,
    gzip_member,
    http_payload,
    records,
    segment_record,
)
from gatehouse.operators.lookups import lookup
from gatehouse.session import configure_session
from gatehouse.store.files import Folder
from gatehouse.store.scratch import materialize, temporary_table

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 12
MIN_REVISIT_BYTES = 1000

# WARC extension field that holds the page id.
PAGE_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
    + BLANK_LINE
)

_RECORD_TYPE = pa.struct(
    {
        "fields": pa.map_(pa.string(), pa.string()),
        "block": pa.binary(),
        "fault": pa.string(),
    }
)
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write one record per (`page_id`, `url`, `html`) row to `.warc.gz` files in a new directory.

    The payload is the UTF-8 encoded `html`, or empty if it is null. Payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is written as a response and the others as revisits of it. A page with
    a null id is always a response, and a null url defaults to about:blank. Duplicate rows are all written, with
    the same record id. Other columns are ignored.
    """
    if not 0 < segment_bytes <= 1 << 23:
        raise ValueError("a segment must hold between 1 byte and 8 MiB")
    spark = configure_session(pages.sparkSession)
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "digest", sha1("payload")
    )
    with temporary_table(
        _find_revisits(pages, min_revisit_bytes), "revisits"
    ) as originals:
        is_revisit = isnotnull("original")
        members = (
            lookup(pages, originals, ["page_id", "digest"])
            .select(
                _build_header(is_revisit, captured_at or datetime.now(UTC)),
                when(~is_revisit, F.col("payload")),
            )
            .toDF("fields", "payload")
            .mapInArrow(
                partial(_encode_gzip_members, segment_bytes=segment_bytes),
                "member binary",
            )
        )
        # The text writer appends a separator to every row, which restores each gzip member's trailing zero byte.
        members.select(F.col("member").cast("string")).write.text(
            path, compression="none", lineSep="\0"
        )
    folder = Folder(spark, path)
    for name in folder.glob("part-*.txt"):
        folder.move(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all `.warc.gz` and `.warc` files under `path`, reassembling segmented records.

    Each row has `record_id`, `record_type`, `url`, `refers_to` (the referenced record id), `fields` (all headers,
    keyed by lowercase name) and `payload` (the HTTP body, or the whole block for non-HTTP records). The payload is
    null for revisits and for corrupt records, where `fault` describes the error. Segments are deduplicated.
    Compressed files are streamed, but each uncompressed file must fit in a task's memory.
    """
    raw_df = _read_raw_records(spark, path)
    is_segment = map_contains_key("fields", "warc-segment-number")
    can_reassemble = is_segment & isnotnull(_origin_record_id())
    error = coalesce("fault", when(is_segment, "segment without origin"))
    records_df = (
        raw_df.where(~can_reassemble)
        .withColumn("fault", error)
        .unionByName(reassemble_segments(raw_df.where(can_reassemble)))
    )

    has_payload = isnull("fault") & ~_header_field("WARC-Type").eqNullSafe("revisit")
    is_http = (
        lower(_header_field("Content-Type"))
        .startswith("application/http")
        .eqNullSafe(True)
    )
    payload = arrow_udf(_extract_payloads, "binary")(
        when(has_payload, F.col("block")), is_http
    )
    return records_df.withColumn("payload", payload).select(
        _origin_record_id().alias("record_id"),
        _header_field("WARC-Type").alias("record_type"),
        _header_field("WARC-Target-URI").alias("url"),
        _header_field("WARC-Refers-To").alias("refers_to"),
        "fields",
        "payload",
        when(has_payload & isnull("payload"), "broken HTTP framing")
        .otherwise(F.col("fault"))
        .alias("fault"),
    )


def reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into their original records. Both input and output have `fields`, `block` and `fault`.

    Segments are deduplicated before the shuffle, so a heavily duplicated record cannot overload a single task.
    """
    segment_number = _header_field("WARC-Segment-Number").try_cast("int")
    segment = struct(
        segment_number.alias("number"),
        "fault",
        F.col("block").cast("string").alias("block"),
    )
    grouped = segments.groupBy(_origin_record_id()).agg(
        sort_array(collect_set(segment)).alias("variants"),
        min_by("fields", struct(zeroifnull(segment_number), "fault")).alias("fields"),
        max_by(
            _header_field("WARC-Segment-Total-Length").try_cast("bigint"),
            segment_number,
        ).alias("stated_length"),
    )

    def is_first_variant(variant: Column, index: Column) -> Column:
        """Check whether this is the first variant with its segment number. Intact variants sort first."""
        return (index == 0) | ~variant["number"].eqNullSafe(
            get("variants", index - 1)["number"]
        )

    is_complete = (
        F.col("parts.number") == sequence(lit(1), size("parts"))
    ) & isnotnull("stated_length")
    has_length_mismatch = length("block") != F.col("stated_length")
    error = when(~is_complete, "missing segment").when(
        has_length_mismatch, "wrong total length"
    )
    return (
        grouped.withColumn("parts", F.filter("variants", is_first_variant))
        .withColumn("block", array_join("parts.block", "").cast("binary"))
        .select(
            "fields", "block", coalesce(array_min("parts.fault"), error).alias("fault")
        )
    )


def build_page_index(records_df: DataFrame) -> DataFrame:
    """Index the output of `read_warc` by `page_id`, with the size and SHA-1 digest of each full payload.

    Revisits inherit the size and digest of the referenced response, and `refers_to` is resolved to that response's
    page id. Duplicate records are dropped.
    """
    entries = materialize(
        records_df.select(
            _header_field(PAGE_FIELD).try_cast("bigint").alias("page_id"),
            length("payload").cast("bigint").alias("bytes"),
            sha1("payload").alias("digest"),
            "record_id",
            "record_type",
            "refers_to",
            "fault",
        ).distinct()
    )
    responses = (
        entries.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.max(struct("bytes", "digest", "page_id")).alias("original"))
    )
    revisits = lookup(entries.where(isnotnull("refers_to")), responses, "refers_to")
    return revisits.unionByName(
        entries.where(isnull("refers_to")), allowMissingColumns=True
    ).select(
        "page_id",
        coalesce("bytes", "original.bytes").alias("payload_bytes"),
        coalesce("digest", "original.digest").alias("payload_digest"),
        "record_type",
        F.col("original.page_id").alias("refers_to"),
        "fault",
    )


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Map each duplicate page to its `original`, so payloads can be joined by page id without skew on the digest."""
    eligible = pages.where(isnotnull("page_id") & (length("payload") >= min_bytes))
    digests = materialize(eligible.select("page_id", "digest"))
    originals = digests.groupBy("digest").agg(F.max("page_id").alias("original"))
    return (
        lookup(digests, originals, "digest", "inner")
        .where(F.col("page_id") < F.col("original"))
        .distinct()
    )


def _header_field(name: str) -> Column:
    return F.col("fields")[name.lower()]


def _origin_record_id() -> Column:
    """Return the origin id for a continuation record, or the record's own id otherwise."""
    return coalesce(
        _header_field("WARC-Segment-Origin-ID"), _header_field("WARC-Record-ID")
    )


def _build_header(is_revisit: Column, captured_at: datetime) -> Column:
    """Build the struct of WARC header fields for a page. Null fields are omitted on write."""

    def build_record_id(page_id_col: str) -> Column:
        return concat(
            lit("<urn:page:"), concat_ws(":", page_id_col, "digest"), lit(">")
        )

    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": regexp_replace(
            coalesce("url", lit("about:blank")), r"[\x00-\x20]", "%20"
        ),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, build_record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        PAGE_FIELD: F.col("page_id").cast("string"),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Encode each record as a gzip member and strip the last byte, which is zero for content under 16 MiB."""
    for batch in batches:
        members = []
        for header, payload in zip(
            batch["fields"].to_pylist(), map(pa.BinaryScalar.as_py, batch["payload"])
        ):
            fields = {
                name: value for name, value in header.items() if value is not None
            }
            block = (
                _HTTP_HEADER
                if payload is None
                else _HTTP_HEADER + chunked(payload, CHUNK_BYTES)
            )
            for segment in segment_record(fields, block, segment_bytes):
                member = gzip_member(*segment)
                if member[-1]:
                    raise ValueError(
                        f"the header of {fields['WARC-Record-ID']} is megabytes long"
                    )
                members.append(member[:-1])
        yield pa.record_batch({"member": pa.array(members, pa.binary())})


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records without reassembly. Neither data source splits files, so each is read in order by one task."""
    load_files = partial(spark.read.load, path, recursiveFileLookup=True)
    lines = load_files("text", pathGlobFilter="*.warc.gz", lineSep=BLANK_LINE.decode())
    streamed = lines.select(
        "_metadata.file_path", concat(F.col("value").cast("binary"), lit(BLANK_LINE))
    )
    chunks = streamed.union(
        load_files("binaryFile", pathGlobFilter="*.warc").select("path", "content")
    )
    return chunks.toDF("file", "piece").mapInArrow(
        _parse_records, "fields map<string, string>, block binary, fault string"
    )


def _parse_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*(col.to_numpy(zero_copy_only=False) for col in batch.columns))
    )
    parsed, buffered_bytes = [], 0
    for _, chunks in groupby(rows, itemgetter(0)):
        for fields, block, error in records(map(itemgetter(1), chunks)):
            parsed.append((list(fields.items()), block, error))
            buffered_bytes += len(block) + 1024
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(parsed, _RECORD_TYPE))
                parsed, buffered_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(parsed, _RECORD_TYPE))


def _extract_payloads(blocks: pa.Array, are_http: pa.Array) -> pa.Array:
    pairs = zip(blocks.to_pylist(), are_http.to_pylist())
    return pa.array(
        [
            http_payload(block) if is_http and block else block
            for block, is_http in pairs
        ],
        pa.binary(),
    )
