"""Score documents for toxicity with a subword classifier trained on labelled documents."""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, when, xxhash64

from cohortloom.llm.arrays import SLICE_BYTES
from cohortloom.llm.labels import clean_labels
from cohortloom.llm.subwords import Bags, SubwordClassifier, TrainingConfig
from cohortloom.llm.tasks import select_id_and_text, stored, with_text_columns

log = logging.getLogger(__name__)


def train_toxicity_classifier(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    sample_rows: int = 8000,
    sample_bytes: int = 20 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train on the full text of a sample of the documents labelled 0 or 1 in ``labels[column]``.

    Documents are sampled by id hash, up to ``sample_rows`` texts and ``sample_bytes`` bytes. Texts larger than an
    eighth of ``sample_bytes`` are excluded. Only the sample is collected to the driver. Null and conflicting labels
    are ignored, and duplicate ids keep the lexicographically smallest text. With no labelled text, the model scores
    every document 1/3. A warning is logged unless both classes are present.
    """
    texts_df = select_id_and_text(docs)
    sample_order = [xxhash64("doc_id"), "doc_id"]
    candidates_df = (
        clean_labels(labels, column)
        .join(texts_df.select("doc_id").distinct(), "doc_id")
        .orderBy(*sample_order)
    )
    n_bytes = octet_length("text")
    labelled_df = texts_df.join(
        broadcast(candidates_df.limit(sample_rows)), "doc_id"
    ).groupBy("doc_id", "label")
    labelled_df = labelled_df.agg(
        F.min(when(n_bytes <= sample_bytes // 8, col("text"))).alias("text")
    ).dropna()
    labelled_df = stored(labelled_df.withColumn("size", n_bytes), "labelled")
    cumulative_df = labelled_df.select(
        "doc_id", F.sum("size").over(Window.orderBy(*sample_order)).alias("used")
    )
    sample = labelled_df.join(
        broadcast(cumulative_df.filter(col("used") <= sample_bytes)),
        "doc_id",
        "left_semi",
    ).toArrow()
    if len(sample["label"].unique()) < 2:
        log.warning(
            "the labelled texts are not of both kinds, so the classifier cannot tell toxic from clean"
        )
    sample = sample.sort_by([("label", "ascending"), ("doc_id", "ascending")])

    # Assign the sorted rows round-robin so that batches are stratified by label.
    n_batches = math.ceil(sample["text"].nbytes / SLICE_BYTES) if len(sample) else 0
    batch_tables = (
        sample.take(np.arange(start, len(sample), n_batches))
        for start in range(min(n_batches, len(sample)))
    )
    batches = [
        (Bags(table["text"].combine_chunks()), table["label"].to_numpy())
        for table in batch_tables
    ]
    return SubwordClassifier(batches, config)


def with_toxicity(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, else 0), based only on the text.

    Null or empty text is scored as having no features. Each row is scored independently and without truncation,
    regardless of its id. Existing columns with these names are overwritten. The model is fixed-size and is broadcast.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> tuple:
        return (broadcast_model.value.probabilities(Bags(texts)),)

    scored_df = with_text_columns(docs, score_batch, "score double")
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))
