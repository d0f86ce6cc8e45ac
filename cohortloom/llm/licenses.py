"""Licence detection by digest of the canonical text, using only built-in Spark functions.

Canonicalisation loosely follows the SPDX matching guidelines. It ignores case, punctuation, whitespace, list
markers, copyright statements, spelling variants and the holder's name in a no-endorsement clause. A copyright
statement covers only the years and holders: it ends with its line or sentence, or where licence terms begin, and any
text after it is retained. The full document is looked up, as is each whole paragraph and line, to detect notices.
Text with any other wording change, or that only mentions a licence, never matches.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    from_json,
    lit,
    lower,
    regexp_replace,
    replace,
    sequence,
    sha2,
    spark_partition_id,
    split,
    when,
    xxhash64,
)

from cohortloom.errors import require_columns
from cohortloom.functions.text import file_name
from cohortloom.llm.license_texts import LONG_TEXT_DIGESTS, get_known_license_texts
from cohortloom.llm.tasks import select_id_and_text, stored, sanitize_text
from cohortloom.operators.frames import add_pushdown_barrier
from cohortloom.sources.lines import source_file
from cohortloom.storage import escape_glob

MAX_BROADCAST_DIGESTS = 100_000

# Maps spelling variants to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "favour": "favor",
    "https": "http",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "organis": "organiz",
    "whilst": "while",
}
EQUIVALENT_PHRASES = {
    "copyright owner": "copyright holder",
    "end of terms and conditions": "",
}

# Words that indicate licence terms and so cannot be part of a copyright holder's name.
LICENSE_TERM_WORDS = """
    all available commercial distributed distribution everyone except forbidden licence licenced license licensed may
    must never no non noncommercial not only permission permitted prohibited proprietary redistribution released
    restricted spdx this unauthorized under unless use
""".split()

# "copyright" followed by one of these words is ordinary prose, not a copyright statement without a year.
PROSE_WORDS = """
    and disclaimer doctrines for holder holders if in interest is law laws licence license notice notices of on or
    owner owners permission resulting statement the to treaty
""".split()

# Abbreviations in holder names whose full stop does not end the copyright statement.
ABBREVIATIONS = "co corp dr inc jr ltd st".split()

# Canonical text is lowercase, so an uppercase letter is a safe placeholder for a removed copyright statement.
_COPYRIGHT_PLACEHOLDER = "C"
_WORD_END = r"(?!\p{L})"
_MARKED_COPYRIGHT_START = (
    r"(?=[c©(])(?:copyright\s*+(?:\(c\)|©|\d{4}|[\[<]y)|©|\(c\)\h*+\d{4})"
)
_BARE_COPYRIGHT_START = rf"^[^\p{{L}}\p{{N}}\n]*+copyright\h++(?!(?:{'|'.join(PROSE_WORDS)}){_WORD_END})(?=\p{{L}})"
_HOLDER_NAME_PARTS = (
    r"<[^<>\s]*+>",
    r"[^\p{L}\n.!;]",
    rf"(?!(?:{'|'.join(LICENSE_TERM_WORDS)}){_WORD_END})\p{{L}}++",
    rf"\.(?!\h)|(?<=\b(?:\p{{L}}|{'|'.join(ABBREVIATIONS)}))\.",
)
_COPYRIGHT_STATEMENT = rf"(?md)(?:{_MARKED_COPYRIGHT_START}|{_BARE_COPYRIGHT_START})(?:{'|'.join(_HOLDER_NAME_PARTS)})*+"

# "All rights reserved" is stripped along with the preceding copyright statement, unless no other text follows it.
_IGNORED_COPYRIGHT_STATEMENT = (
    rf"{_COPYRIGHT_PLACEHOLDER}(?:allrightsreserved(?!{_COPYRIGHT_PLACEHOLDER}*+\z))?"
)

_GAP = r"[^\p{L}\p{N}.:;]*+"
_LIST_MARKER = rf"(?:[.:;]|\A)({_GAP}(?:(?:and|or)\b{_GAP})?+)(?<![^\s(])(?:\d{{1,2}}|[a-z])(?=[.)]\s)"
_NAMED_HOLDER = r"neither\W++the\W++names?\W++of\b(?:[^\w;]|(?!(?:nor\W++the\W++names|neither|may)\b)\w++)++nor\b"
_VERSION_WORD_OR_ZERO = r"[v.](?:(?<=\bv)(?:ersion)?[^\p{L}\p{N}]*+(?=\d)|(?<=\d\.)0\b)"
_NON_ALPHANUMERIC = r"[^a-z\n\p{L}\p{N}]++"


def builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license_id`` and ``text`` for common short licences and standard notices."""
    return _pairs_to_df(spark, get_known_license_texts()).toDF("license_id", "text")


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return the ``license_digests`` of ``builtin_licenses`` plus precomputed digests of common long licences."""
    return license_digests(builtin_licenses(spark)).union(
        _pairs_to_df(spark, LONG_TEXT_DIGESTS)
    )


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``license_id`` and ``text`` from files named ``<id>`` or ``<id>.txt``, as in the SPDX licence list."""
    license_id = regexp_replace(file_name(source_file()), r"\.txt$", "").alias(
        "license_id"
    )
    return spark.read.load(escape_glob(folder), "binaryFile").select(
        license_id, sanitize_text("content").alias("text")
    )


def license_digests(known: DataFrame) -> DataFrame:
    """Return ``license_id`` and the canonical ``digest`` of each ``text``, skipping texts with no words."""
    require_columns(known, ["license_id", "text"], "the known licences")
    texts = add_pushdown_barrier(
        known.select("license_id", canonical_lines(sanitize_text()).alias("lines")),
        "lines",
    )
    non_empty = texts.filter(col("lines").rlike(rf"[^\n{_COPYRIGHT_PLACEHOLDER}]"))
    return non_empty.select("license_id", _compute_digest(col("lines")).alias("digest"))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, the sorted ``licenses`` detected and ``is_license_text`` for each row.

    ``text_digest`` is the SHA-256 of the full canonical text. ``is_license_text`` is true if that digest is known, in
    which case notices quoted in the text are ignored. ``known`` has one row per text variant, with a ``license_id``
    and either a ``text`` or a ``digest``. It defaults to ``builtin_digests``.

    A variant shared by several licences matches all of them. Variants with no id or no words never match, nor do
    null or empty documents. Rows with null or duplicate ids each get a result, texts are never truncated, and other
    columns are ignored.
    """
    digests = _build_digest_lookup(
        builtin_digests(docs.sparkSession) if known is None else known
    )
    texts = add_pushdown_barrier(
        select_id_and_text(docs).select(
            "doc_id", canonical_lines(col("text")).alias("lines")
        ),
        "lines",
    )

    # Salt by input partition so duplicates collapse only within it, which bounds the copies one task must restore.
    keys = {
        "text_digest": _compute_digest(col("lines")),
        "salt": xxhash64("lines", spark_partition_id()),
    }
    texts = add_pushdown_barrier(texts.withColumns(keys), *keys)
    group_cols = ["doc_id", *keys]

    # The leading null is a sentinel for the full text. It also keeps documents with no matches in the result.
    paragraphs = when(col("lines").contains("\n\n"), split("lines", "\n\n")).otherwise(
        array()
    )
    parts = array_remove(concat(paragraphs, split("lines", "\n")), "")
    segments = texts.select(
        *group_cols, explode(array_prepend(parts, lit(None).cast("string")))
    )
    is_full_text = col("col").isNull()
    digest = when(is_full_text, col("text_digest")).otherwise(
        _compute_digest(col("col"))
    )
    segments = segments.select(
        *group_cols, is_full_text.alias("entire"), digest.alias("digest")
    )

    matches = segments.join(digests, "digest", "left").filter(
        col("entire") | col("license_id").isNotNull()
    )
    full_text_licenses = F.max(when(col("entire"), col("license_id")))
    segment_licenses = array_distinct(flatten(collect_set("license_id")))
    results = matches.groupBy(*group_cols).agg(
        array_sort(coalesce(full_text_licenses, segment_licenses)).alias("licenses"),
        full_text_licenses.isNotNull().alias("is_license_text"),
        count_if("entire").alias("copies"),
    )
    return results.withColumn("copies", explode(sequence(lit(1), "copies"))).drop(
        "copies", "salt"
    )


def canonical_lines(text: Column) -> Column:
    """Normalise text to the lowercase letters and digits used for matching, preserving newlines."""
    text = regexp_replace(
        lower(text), _COPYRIGHT_STATEMENT, f"\n{_COPYRIGHT_PLACEHOLDER} "
    )
    text = regexp_replace(text, _VERSION_WORD_OR_ZERO, "")
    text = regexp_replace(text, _LIST_MARKER, "$1")
    text = regexp_replace(
        text, _NAMED_HOLDER, "neither the name of the copyright holder nor"
    )
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(text, _NON_ALPHANUMERIC, "")


def _compute_digest(lines: Column) -> Column:
    text = regexp_replace(replace(lines, lit("\n")), _IGNORED_COPYRIGHT_STATEMENT, "")
    for variant, canonical in EQUIVALENT_PHRASES.items():
        text = replace(
            text, lit(variant.replace(" ", "")), lit(canonical.replace(" ", ""))
        )
    return sha2(text, 256)


def _build_digest_lookup(known: DataFrame) -> DataFrame:
    """Return one row per ``digest`` with all its licence ids. Small lookups are broadcast; others are shuffled."""
    known = license_digests(known) if "text" in known.columns else known
    require_columns(known, ["license_id", "digest"], "the known licences")
    by_digest = (
        known.select(col("license_id").cast("string"), "digest")
        .dropna()
        .groupBy("digest")
    )
    digests = stored(
        by_digest.agg(collect_set("license_id").alias("license_id")), "licenses"
    )
    return broadcast(digests) if digests.count() <= MAX_BROADCAST_DIGESTS else digests


def _pairs_to_df(spark: SparkSession, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    pairs_array = from_json(lit(json.dumps(pairs)), "array<array<string>>")
    return spark.tvf.explode(pairs_array).selectExpr("col[0]", "col[1]")
