"""Rule-based quality filters, plus an isolation forest on their statistics to detect low-quality text they miss."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, xxhash64

from cohortloom.errors import require_columns
from cohortloom.llm.isolation import IsolationForest
from cohortloom.llm.labels import clean_labels
from cohortloom.llm.tasks import with_computed_columns, with_text_columns
from cohortloom.llm.text_statistics import STATISTICS, text_statistics
from cohortloom.operators.joins import join_details

MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30

_SCORE_STEPS = 1000

# Differences in per-word rates below this value are too small to distinguish texts.
_RESOLUTION = 0.03


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``base_failed`` flag and the following counts, splitting words on ASCII whitespace:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``#*$%&|<>``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in an 8-gram that occurs at least twice in the text;
    - ``n_upper_words`` and ``n_plain_words``: uppercase words and purely alphabetic words;
    - ``n_echoed_words``: words identical to the previous word.

    A text fails the base rules if it has fewer than 20 words or over 30% of them are repeated. Null or empty text
    therefore has all-zero counts and fails. Each row is processed independently and without truncation, regardless
    of its id. Existing columns with these names are overwritten.
    """
    statistics = with_text_columns(
        docs, text_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return statistics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | is_repetitive
    )


@dataclass(frozen=True)
class QualityModel:
    """Quality classifier for the output of ``with_rule_statistics``.

    Materialize that output first so that fitting and scoring need only one pass over the texts.
    """

    forest: IsolationForest
    threshold: float = 1.0

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        sample_rows: int = 8192,
    ) -> "QualityModel":
        """Fit on the labelled rows that pass the base rules; ``label_col`` is 1 for high quality and 0 for low.

        The forest is trained on a hash-based sample of at most ``sample_rows`` positive rows. The threshold minimizes
        misclassifications over all labelled rows. Null and conflicting labels are ignored. Unless both classes are
        present, the model is left uncalibrated and only the base rules apply.
        """
        require_columns(
            statistics, ["doc_id", "base_failed", *STATISTICS], "the statistics"
        )
        passing = statistics.filter(~col("base_failed")).select("doc_id", *STATISTICS)
        labelled = join_details(
            passing, clean_labels(labels, label_col), ["doc_id"], "inner"
        )
        sample = (
            labelled.filter("label = 1")
            .orderBy(xxhash64(*labelled.columns))
            .limit(sample_rows)
        )
        features = _build_features(*sample.select(*STATISTICS).toArrow().columns)
        uncalibrated = cls(IsolationForest(features, resolution=_RESOLUTION))

        score_bucket = ceil(col("anomaly_score") * _SCORE_STEPS)
        histogram = np.zeros((2, _SCORE_STEPS + 1))
        for label, bucket, count in (
            uncalibrated._with_scores(labelled)
            .groupBy("label", score_bucket)
            .count()
            .collect()
        ):
            histogram[label, bucket] = count
        if not histogram.any(axis=1).all():
            return uncalibrated
        false_positives, true_positives = histogram.cumsum(axis=1)
        best_buckets = np.flatnonzero(
            true_positives - false_positives == (true_positives - false_positives).max()
        )
        return cls(
            uncalibrated.forest,
            float(best_buckets[len(best_buckets) // 2] / _SCORE_STEPS),
        )

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` and ``kept``, true if a row passes the base rules and scores at most the threshold."""
        is_inlier = col("anomaly_score") <= self.threshold
        return self._with_scores(statistics).withColumn(
            "kept", ~col("base_failed") & is_inlier
        )

    def _with_scores(self, statistics: DataFrame) -> DataFrame:
        def score_batch(*counts: pa.Array) -> list[tuple]:
            return [(self.forest.scores(_build_features(*counts)),)]

        return with_computed_columns(
            statistics, score_batch, "anomaly_score double", *map(col, STATISTICS)
        )


def _build_features(n_words: pa.Array, *counts: pa.Array) -> np.ndarray:
    """Normalize each count by the word count, so that length alone never makes a text an outlier."""
    return (
        np.column_stack([count.to_numpy() for count in counts])
        / np.maximum(n_words.to_numpy(), 1)[:, None]
    )
