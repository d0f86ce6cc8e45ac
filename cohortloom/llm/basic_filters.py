"""Five common corpus quality filters, expressed as conditions on per-text metrics."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from cohortloom.errors import require_columns
from cohortloom.llm.arrays import (
    Words,
    byte_class,
    to_flat_bytes,
    sizes_to_run_ids,
    run_starts,
    run_sums,
)
from cohortloom.llm.filter_audit import audit_filters
from cohortloom.llm.tasks import (
    doc_id_sort_key,
    named,
    stored,
    text_digest,
    sanitize_text,
    with_text_columns,
)
from cohortloom.operators.joins import join_details

SYMBOLS = b"#$%&*|"

_TEXT_METRICS_SCHEMA = "n_words long, n_distinct_words long, n_code_points long, n_capitals long, n_symbols long"


def basic_failure_conditions() -> dict[str, Column]:
    """Return each filter's failure condition over the output of ``text_facts``.

    A: too short, B: repetitive, C: excessive uppercase, D: contains symbols, E: exact duplicate.
    """
    return {
        "A": col("n_words") < 200,
        "B": 100 * col("n_distinct_words") < 50 * col("n_words"),
        "C": 100 * col("n_capitals") > 2 * col("n_code_points"),
        "D": col("n_symbols") > 0,
        "E": col("is_copy"),
    }


def text_facts(docs: DataFrame, part_column: str = "source") -> DataFrame:
    """Return each row's ``doc_id``, ``part``, full-text metrics and ``is_copy`` duplicate flag.

    ``is_copy`` is true if a row with a smaller id has the same text. Words are split on ASCII whitespace, and only
    A-Z count as capitals. Texts are read once, and their SHA-256 digests are shuffled in their place.
    """
    require_columns(docs, ["doc_id", "text", part_column], "the corpus")
    texts = docs.select(
        col("doc_id").cast("long"),
        named(part_column).alias("part"),
        sanitize_text().alias("text"),
    )
    metrics = with_text_columns(
        texts.withColumn("digest", text_digest()), _count, _TEXT_METRICS_SCHEMA
    )
    metrics = stored(metrics.drop("text"), "text-facts")
    texts = metrics.groupBy("digest").agg(
        F.min(doc_id_sort_key()).alias("first"), F.max(doc_id_sort_key()).alias("last")
    )
    joined = join_details(metrics, texts.filter("first < last"), ["digest"])
    is_duplicate = (col("first") < doc_id_sort_key()).eqNullSafe(True)
    return joined.withColumn("is_copy", is_duplicate).drop("digest", "first", "last")


def audit_basic_filters(
    docs: DataFrame, labels: DataFrame, part_column: str = "source"
) -> DataFrame:
    """Run ``audit_filters`` on ``basic_failure_conditions``, deriving ``good_lost`` and ``toxic_lost`` from ``labels``.

    A document is good or toxic if any ``labels`` row for its id has ``quality`` or ``toxic`` equal to 1, respectively.
    Null text is treated as empty, and texts are never truncated. Rows that share an id are all counted and are not
    duplicates of each other. Null ids sort last and have no label. Other columns are ignored, and either input may
    be empty.
    """
    require_columns(labels, ["doc_id", "quality", "toxic"], "the labels")
    label_columns = {"good_lost": "quality", "toxic_lost": "toxic"}
    labels_by_id = labels.groupBy(col("doc_id").cast("long").alias("doc_id"))
    doc_labels = labels_by_id.agg(
        *(
            bool_or(col(label).try_cast("int") == 1).alias(label)
            for label in label_columns.values()
        )
    )
    metrics = join_details(text_facts(docs, part_column), doc_labels, ["doc_id"])
    return audit_filters(
        metrics,
        basic_failure_conditions(),
        col("part"),
        {name: col(label) for name, label in label_columns.items()},
    )


def _count(texts: pa.Array) -> tuple:
    words, (data, offsets) = Words.of(texts), to_flat_bytes(texts)
    row_word_keys = np.sort(sizes_to_run_ids(words.counts) << 32 | words.codes)
    return (
        words.counts,
        run_sums(run_starts(row_word_keys), words.offsets),
        pc.utf8_length(texts),
        run_sums((data >= ord("A")) & (data <= ord("Z")), offsets),
        run_sums(byte_class(SYMBOLS).take(data), offsets),
    )
