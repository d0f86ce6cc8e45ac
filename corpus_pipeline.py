"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory, which also holds the
``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns, regardless of
name. Every stage processes texts of any length without truncation, treats null text as empty, and accepts empty
input. See each stage's docstring for how it handles ties, duplicate rows and null ids.

Run with ``python corpus_pipeline.py <data folder> <output>``, or pass the same arguments to ``spark-submit``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from cohortloom.llm import contamination, near_duplicates, packing, repeats, toxicity
from cohortloom.llm.queries import (
    BYTE_VOCABULARY,
    SEQUENCE_END_ID,
    read_table,
    toxicity_model,
)
from cohortloom.llm.tasks import named, stored
from cohortloom.llm.tokenizing import get_tokenizer_path
from cohortloom.session import build_session
from cohortloom.sources.sinks import write_parquet
from cohortloom.workspace import temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result. A score of exactly 0.5 counts as toxic.
    Texts with no words get the baseline score. If there are no labels, a warning is issued and nothing is dropped.
    """
    scored = toxicity.with_toxicity(_pack_metadata(docs), toxicity_model(spark, sf_dir))
    return _unpack_metadata(scored.filter("predicted = 0"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, linked by similarity >= 0.8 on five-word shingles.

    Exactly one row is kept among duplicate rows or ties on id; null ids sort last. Texts with no words
    are not clustered and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and drop documents left empty.

    Null and empty input texts pass through unchanged, and ``n_chars`` is recomputed for modified texts. Duplicate
    rows do not count as earlier occurrences of each other. Ties on id are broken by hash, and null ids sort last.
    """
    deduped = repeats.remove_repeats(_pack_metadata(docs), whole_characters=True)
    changed = size("spans") > 0
    deduped = deduped.withColumn(
        "text", when(changed, col("kept").cast("string")).otherwise(col("text"))
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(changed, length).otherwise(col("rest.n_chars"))
        deduped = deduped.withColumn("rest", col("rest").withField("n_chars", n_chars))
    return _unpack_metadata(deduped.filter(~changed | (col("text") != "")), docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact match, fuzzy match or residual fragment of a benchmark item.

    Passage deduplication can remove enough of an item that the remainder no longer matches. A row is therefore also
    dropped if the original text for its id in ``sf_dir`` contains an item and the row retains eight consecutive words
    of it. Rows with a null id are checked on their current text only. Duplicate rows get the same result, and texts
    with no words are kept.
    """
    raw_docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    flagged = contamination.with_residual_contamination(
        _pack_metadata(docs), raw_docs, benchmark
    )
    matched = contamination.with_benchmark_matches(
        flagged.filter(~col("has_remnant")), benchmark
    )
    return _unpack_metadata(matched.filter(~col("contaminated")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and its position in a 1,024-token sequence.

    All rows are packed, including duplicates and null ids. An empty text yields only the end-of-sequence token.
    Other columns are dropped.
    """
    return packing.pack(
        packing.tokenize_and_split(
            docs, get_tokenizer_path(BYTE_VOCABULARY), SEQUENCE_END_ID
        )
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="From raw documents to packed training sequences."
    )
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="where to write the sequences, one a row, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus pipeline")
    with temporary_scratch():
        write_parquet(packing.assemble_sequences(run(spark, args.data)), args.output)


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in the ``rest`` struct so that result columns cannot overwrite them."""
    metadata_cols = (named(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*metadata_cols).alias("rest"))


def _unpack_metadata(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select(
        *(
            name if name == "text" else col("rest")[name].alias(name)
            for name in docs.columns
        )
    )


if __name__ == "__main__":
    main()
