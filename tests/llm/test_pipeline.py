"""Pipeline tests on the sample corpus plus injected synthetic cases. Each stage is checked against its own input."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from cohortloom.llm.contamination import with_benchmark_matches
from cohortloom.llm.queries import read_table
from cohortloom.operators.frames import stack
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    documents,
    unpack_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

CLEAN, TOXIC, COPY, NEAR_COPY, QUOTING, LEAKING = range(10_000, 10_006)


@pytest.fixture(scope="module")
def stages(spark, sample_dir, sample_db, tmp_path_factory):
    """Run the pipeline and return ``(dtypes, rows)`` for its input and for each stage's output."""
    labelled = "documents JOIN labels USING (doc_id)"
    [(toxic_text,)] = sample_db.sql(
        f"SELECT max(text) FROM {labelled} WHERE toxic = 1 AND lang = 'en'"
    ).fetchall()
    [(benchmark_text,)] = sample_db.sql(
        "SELECT arg_max(text, length(text)) FROM benchmark"
    ).fetchall()
    original = generate_text("original", 300)
    synthetic_rows = [
        (CLEAN, original),
        (TOXIC, " ".join(reversed(toxic_text.split()))),
        (COPY, original),
        (NEAR_COPY, f"{original.title()} and a little more".replace("Ñ", "ñ")),
        (
            QUOTING,
            f"{generate_text('before', 200)} [{generate_text('original', 60)}] {generate_text('after', 200)}",
        ),
        (
            LEAKING,
            f"{generate_text('leaking', 100)} {'  '.join(benchmark_text.split()[1:])}",
        ),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    sample_df = read_table(spark, sample_dir, "documents")
    synthetic_df = documents(spark, synthetic_rows + edge_case_rows()).withColumn(
        "n_chars", length("text")
    )
    with_conflicting_columns(
        stack([sample_df.filter("doc_id < 900"), synthetic_df])
    ).write.parquet(f"{data_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        shutil.copy(Path(sample_dir, f"{name}.parquet"), data_dir)

    tables = [read_table(spark, str(data_dir), "documents")]
    original_stored = corpus_pipeline.stored
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "stored",
            lambda *args: tables.append(original_stored(*args)) or tables[-1],
        )
        assert corpus_pipeline.run(spark, str(data_dir)) is tables[-1]
    return [(table.dtypes, table.collect()) for table in tables]


def test_synthetic_documents_are_dropped_at_expected_stages(stages):
    ids_by_stage = [
        {row.doc_id for row in rows if CLEAN <= (row.doc_id or 0) <= LEAKING}
        for _, rows in stages
    ]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [{TOXIC}, {COPY, NEAR_COPY}, set(), {LEAKING}, set()]


def test_filters_preserve_schema_and_most_rows(stages):
    assert all(dtypes == stages[0][0] for dtypes, _ in stages[:-1])
    for stage in (1, 2, 4):
        before = set(stages[stage - 1][1])
        after = set(stages[stage][1])
        assert after < before and len(after) > 0.8 * len(before)


def test_duplicate_passage_is_removed_from_later_document_only(stages):
    rows = {row.doc_id: row for row in stages[3][1]}
    assert rows[CLEAN].text == generate_text("original", 300)
    assert (
        rows[QUOTING].text
        == f"{generate_text('before', 200)} [] {generate_text('after', 200)}"
    )
    assert (rows[900].text, rows[901].text, rows[907].text) == (None, "", "a")
    assert all(
        row.n_chars == len(row.text) for row in rows.values() if row.text is not None
    )


def test_packed_sequences_match_tokens_of_retained_documents(stages, byte_vocabulary):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    encoded = [
        (row.doc_id, [*tokenizer.encode(row.text or "").ids, 2]) for row in stages[4][1]
    ]
    assert sum(row.length for row in stages[5][1]) == sum(
        len(ids) for _, ids in encoded
    )
    first_pieces = [
        (row.doc_id, unpack_token_ids(row.ids))
        for row in stages[5][1]
        if row.piece == 0
    ]
    assert_rows_equal(
        first_pieces,
        [(doc_id, ids[: (len(ids) - 1) % 1024 + 1]) for doc_id, ids in encoded],
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, sample_dir, stage):
    assert (
        stage(
            spark, read_table(spark, sample_dir, "documents").limit(0), sample_dir
        ).collect()
        == []
    )


def test_document_is_dropped_if_benchmark_item_is_partly_removed_and_retained_if_fully_removed(
    spark, tmp_path
):
    item_words = words("item", 59)
    data_dir = str(tmp_path)
    rows = [
        (1, f"{generate_text(1, 50)} {' '.join(item_words[:24])}"),
        (2, f"{generate_text(2, 50)} {' '.join(item_words)}"),
        (3, generate_text(3, 50)),
    ]
    rows.append((4, f"{generate_text(4, 50)} [{' '.join(item_words)}]"))
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    documents(spark, [(1, " ".join(item_words))], "item_id").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    deduplicated_df = corpus_pipeline.cut_repeated_passages(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )
    assert (
        with_benchmark_matches(
            deduplicated_df, read_table(spark, data_dir, "benchmark")
        )
        .filter("contaminated")
        .isEmpty()
    )
    assert_rows_equal(
        corpus_pipeline.drop_contaminated(spark, deduplicated_df, data_dir),
        [rows[0], rows[2], (4, f"{generate_text(4, 50)} []")],
    )


def test_cli_writes_assembled_sequences(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    documents(spark, [(1, "one"), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
