"""A content-addressed archive of WARC records (ISO 28500), implemented with built-in Spark functions.

An archive is a directory with two Parquet tables:

- ``payloads``: one row per distinct ``payload``, keyed by its SHA-256 ``digest``;
- ``heads``: one row per record, with its ``head`` (the exact bytes before the payload), the payload ``digest``
  and an ``inline`` flag that is true if the record contains the payload and false if a revisit only references it.

Joining the tables restores the original records byte for byte. Digests are always verified: payloads are
deduplicated by content on write and rehashed on read.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    get,
    length,
    lit,
    lower,
    md5,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    sha2,
    struct,
    substring_index,
    when,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.llm.task_files import require_empty_directory
from cohortloom.llm.tasks import dropping_shuffle_files, stored, sanitize_text
from cohortloom.operators.joins import skew_join
from cohortloom.storage import escape_glob

RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"
REFERS_TO_PAGE_FIELD = "WARC-Refers-To-Page-ID"

# Skew threshold: each restored record includes its full payload, so this many records can overload a task.
_COMMON_PAYLOAD_RECORDS = 1000

# The WARC 1.1 profile for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_UNKNOWN_URI = "about:blank"
_HEX_SHA256 = r"(?<=^sha256:)\p{XDigit}{64}$"


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to a new archive.

    When pages share a payload of at least ``min_revisit_bytes``, the one with the lowest id becomes the response
    record and the rest become revisit records. Null ids sort last, ties are broken by URL, and exact duplicate rows
    produce a single response. Null HTML becomes an empty payload and a null URL becomes ``about:blank``. Line breaks
    and spaces in URLs are percent-encoded. Other columns are ignored, and empty input produces an empty archive.
    """
    require_columns(pages, ["page_id", "url", "html"], "the pages")
    require_empty_directory(pages.sparkSession, path)
    payload = sanitize_text("html").cast("binary")
    metadata_cols = sha2(payload, 256).alias("digest"), length(payload).alias("size")
    captures_df = stored(
        pages.select(
            col("page_id").cast("long"),
            _target_uri().alias("uri"),
            *metadata_cols,
            _row_id(),
        ),
        "pages",
    )

    sort_key = struct(col("page_id").isNull(), "page_id", "uri", "row")
    by_digest = captures_df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    originals_df = by_digest.agg(
        F.min(sort_key).alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined_df = skew_join(
        [captures_df, stored(originals_df, "originals")],
        ["digest"],
        "left",
        _COMMON_PAYLOAD_RECORDS,
    )
    joined_df = joined_df.withColumn(
        "original", when(col("original.row") != col("row"), col("original"))
    )
    heads_df = joined_df.select(
        _build_page_headers(captured_at).alias("head"),
        "digest",
        col("original").isNull().alias("inline"),
    )
    _write_archive_tables(heads_df, pages.select(payload.alias("payload")), path)


def archive_records(records: DataFrame, path: str) -> None:
    """Write existing records (the binary ``head`` and ``payload`` from ``read_warc_files``) to a new archive.

    The job fails if a record declares a hex SHA-256 digest that does not match its payload. Nulls are treated as
    empty bytes, and duplicate records are kept.
    """
    require_columns(records, ["head", "payload"], "the records")
    require_empty_directory(records.sparkSession, path)
    head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
    declared_digest = lower(
        regexp_substr(header_field(head, "WARC-Payload-Digest"), lit(_HEX_SHA256))
    )
    is_revisit = header_field(head, "WARC-Type").eqNullSafe("revisit") & (
        length(payload) == 0
    )
    is_inline = ~(is_revisit & declared_digest.isNotNull())
    actual_digest = sha2(payload, 256)
    error = raise_error(
        concat(
            lit("a record's payload does not have its declared digest "),
            declared_digest,
        )
    )
    digest = (
        when(~is_inline, declared_digest)
        .when(declared_digest != actual_digest, error)
        .otherwise(actual_digest)
    )
    heads_df = records.select(
        head.alias("head"), digest.alias("digest"), is_inline.alias("inline")
    )
    _write_archive_tables(
        heads_df, records.filter(is_inline).select(payload.alias("payload")), path
    )


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each original ``record`` in an archive, with its ``head`` and resolved ``payload``.

    A corrupt or missing payload fails the job. ``payload`` is null only for revisits that reference content outside
    the archive. To handle skew, heads with a frequent digest are spread across tasks and the payload is replicated.
    """
    heads_df, payloads_df = (
        spark.read.parquet(f"{escape_glob(path)}/{name}")
        for name in ("heads", "payloads")
    )

    def validate_payload(is_valid: Column, reason: str) -> Column:
        error = raise_error(
            concat(lit(f"the archive has {reason} the payload "), "digest")
        )
        return when(is_valid, col("payload")).otherwise(error)

    verified_df = payloads_df.withColumn(
        "payload", validate_payload(sha2("payload", 256) == col("digest"), "damaged")
    )
    joined_df = skew_join(
        [heads_df, verified_df], ["digest"], "left", _COMMON_PAYLOAD_RECORDS
    )
    joined_df = joined_df.withColumn(
        "payload", validate_payload(col("payload").isNotNull() | ~col("inline"), "lost")
    )
    body = when(col("inline"), col("payload")).otherwise(lit(b""))
    return joined_df.select(
        concat("head", body, lit(RECORD_END)).alias("record"), "head", "payload"
    )


def header_field(record: Column, name: str) -> Column:
    """Extract a header field from a record or head, or null if absent. Only the WARC header is searched."""
    header = substring_index(record.cast("string"), "\r\n\r\n", 1)
    return get(
        regexp_extract_all(header, lit(rf"(?i)\r\n\Q{name}\E:[ \t]*([^\r\n]*)")), 0
    )


def _write_archive_tables(
    heads_df: DataFrame, payloads_df: DataFrame, path: str
) -> None:
    """Write both archive tables. ``heads`` is written last, so its presence marks the archive as complete."""
    spark = heads_df.sparkSession
    with dropping_shuffle_files(spark):
        deduplicated_df = payloads_df.distinct().select(
            sha2("payload", 256).alias("digest"), "payload"
        )
        deduplicated_df.write.parquet(f"{path}/payloads", compression="zstd")
        digest_counts_df = (
            spark.read.parquet(f"{escape_glob(path)}/payloads")
            .groupBy("digest")
            .count()
        )
        if not digest_counts_df.filter("count > 1").isEmpty():
            raise InputError("two different payloads have the same SHA-256")
        heads_df.write.parquet(f"{path}/heads", compression="zstd")


def _row_id() -> Column:
    return monotonically_increasing_id().alias("row")


def _target_uri() -> Column:
    uri = coalesce(nullif(sanitize_text("url"), lit("")), lit(_UNKNOWN_URI))
    for char in "\r\n\t ":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _record_id(
    page_id: Column, uri: Column, row_id: Column, captured_at: str
) -> Column:
    """Build a name-based UUID, so that a revisit can derive the id of the record it references."""
    name_hash = md5(concat_ws(" ", "digest", lit(captured_at), page_id, uri, row_id))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_headers(captured_at: str) -> Column:
    """Build the WARC and HTTP headers for a page, omitting null fields."""
    original = col("original")
    key_cols = ("page_id", "uri", "row")
    is_revisit = original.isNotNull()
    http_header = concat(lit(_HTTP_HEAD), col("size").cast("string"), lit("\r\n\r\n"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(*map(col, key_cols), captured_at),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": col("uri"),
        PAGE_ID_FIELD: col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(
            is_revisit, _record_id(*(original[name] for name in key_cols), captured_at)
        ),
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": when(is_revisit, captured_at),
        REFERS_TO_PAGE_FIELD: original["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(col("size")),
    }
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), http_header).cast(
        "binary"
    )
