"""A linear softmax classifier over averaged subword embeddings.

Based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016), and Bojanowski et al., "Enriching
Word Vectors with Subword Information" (2017). Each word and its character n-grams are hashed to rows of a single
embedding table, so an out-of-vocabulary misspelling shares many rows with the correctly spelled word.
"""

import copy
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.arrays import (
    Words,
    to_flat_bytes,
    mix_hash64,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
    run_sums,
)

NUM_HASH_BUCKETS = 1 << 18
GRAM_SIZES = (3, 4, 5)


class Bags:
    """Bag-of-subwords features, stored as two sparse matrices: texts by words, and words by embedding rows."""

    def __init__(self, texts: pa.Array):
        raw_words = Words.of(texts)
        normalized = pc.dictionary_encode(
            pc.ascii_trim(pc.utf8_lower(raw_words.distinct), string.punctuation)
        )
        words = Words(
            normalized.dictionary,
            normalized.indices.to_numpy().take(raw_words.codes),
            raw_words.offsets,
        )
        self._rows, self._row_offsets = _subword_rows(words)

        text_word_keys, counts = np.unique(
            sizes_to_run_ids(words.counts) << 32 | words.codes, return_counts=True
        )
        text_ids = text_word_keys >> 32
        self._words = text_word_keys.astype(np.int32)
        self._word_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
        self.sizes = np.maximum(words.totals(np.diff(self._row_offsets)), 1)
        self._weights = (counts / self.sizes[text_ids]).astype(np.float32)

    def means(self, per_row: np.ndarray) -> np.ndarray:
        """Given one value per embedding row, return the mean over each text's subwords."""
        per_word = run_sums(per_row.take(self._rows), self._row_offsets)
        return run_sums(per_word.take(self._words) * self._weights, self._word_offsets)

    def lone_words(self, text_mask: np.ndarray) -> "Bags":
        """Return a single-word bag for each distinct word in the texts selected by ``text_mask``."""
        bags = copy.copy(self)
        bags._words = np.unique(
            self._words[np.repeat(text_mask, np.diff(self._word_offsets))]
        )
        bags._word_offsets, bags.sizes = (
            np.arange(len(bags._words) + 1),
            np.diff(self._row_offsets)[bags._words],
        )
        bags._weights = (1 / bags.sizes).astype(np.float32)
        return bags

    def spread(self, per_text: np.ndarray) -> np.ndarray:
        """Distribute each text's value across its embedding rows. This is the transpose of ``means``."""
        contributions = np.repeat(per_text, np.diff(self._word_offsets)) * self._weights
        per_word = np.bincount(self._words, contributions, len(self._row_offsets) - 1)
        return np.bincount(
            self._rows,
            np.repeat(per_word, np.diff(self._row_offsets)),
            NUM_HASH_BUCKETS,
        ).astype(np.float32)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``sparsity`` is the threshold, in standard errors, for a row to become nonzero.

    The mean embedding of a few words has far higher variance than that of a document, so a chance subword match could
    decide the prediction. Each word of a class 0 text is therefore also a class 0 example, weighted by ``lone_words``.
    """

    dimensions: int = 8
    steps: int = 240
    sparsity: float = 0.25
    lone_words: float = 0.1
    embedding_rate: float = 300.0
    output_rate: float = 0.003
    bias_rate: float = 0.3
    seed: int = 0


class SubwordClassifier:
    """Binary text classifier: ``softmax(mean(embeddings[bag]) @ output + bias)``."""

    def __init__(
        self,
        batches: Sequence[tuple[Bags, np.ndarray]],
        config: TrainingConfig = TrainingConfig(),
    ):
        """Jointly fit all parameters on batches of bags and labels, using Adam with a group lasso on embedding rows.

        Errors on the minority class are upweighted. With no batches, the classifier keeps its initial parameters
        and predicts a probability of 1/3 for every text.
        """
        rng = np.random.default_rng(config.seed)
        self.embeddings = rng.uniform(
            -1, 1, (NUM_HASH_BUCKETS, config.dimensions)
        ).astype(np.float32) * bool(batches)
        self.output = rng.normal(
            0, (2 * config.dimensions) ** -0.5, (config.dimensions, 2)
        ).astype(np.float32)
        class_counts = np.array([2, 1]) + sum(
            np.bincount(labels, minlength=2) for _, labels in batches
        )
        self.bias = np.log(class_counts)
        if batches:
            self._fit(batches, np.sqrt(class_counts.mean() / class_counts), config)

    def row_logits(self) -> np.ndarray:
        """Return each row's log-odds contribution. The model is linear, so this can be computed before averaging."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0])

    def probabilities(self, bags: Bags) -> np.ndarray:
        log_odds = bags.means(self.row_logits()) + self.bias[1] - self.bias[0]
        return np.exp(-np.logaddexp(0, -log_odds))

    def _fit(
        self,
        batches: Sequence[tuple[Bags, np.ndarray]],
        class_weights: np.ndarray,
        config: TrainingConfig,
    ) -> None:
        penalties = config.sparsity * _gradient_noise([bags for bags, _ in batches])
        row_adam = _Adam()
        output_adam = _Adam()
        bias_adam = _Adam()
        class_signs = np.array([-1, 1], np.float32)
        negative_word_bags = [bags.lone_words(labels == 0) for bags, labels in batches]
        for step in range(config.steps):
            (bags, labels), decay = (
                batches[step % len(batches)],
                1 - step / config.steps,
            )
            errors = (
                (self.probabilities(bags) - labels)
                * class_weights[labels]
                / len(labels)
            )
            word_bags = negative_word_bags[step % len(batches)]
            word_errors = (
                config.lone_words
                * self.probabilities(word_bags)
                / max(len(word_bags.sizes), 1)
            )
            row_grad = bags.spread(errors) + word_bags.spread(word_errors)
            contrast = self.output @ class_signs
            contrast_norm = np.linalg.norm(contrast)
            contrast_grad = (
                row_grad @ self.embeddings
                + penalties @ _lengths(self.embeddings) * contrast / contrast_norm
            )

            grad_mean, grad_rms = row_adam.observe(row_grad)
            rates = (
                config.embedding_rate * decay / (grad_rms + penalties) / contrast_norm
            )
            self.embeddings -= np.outer(rates * grad_mean, contrast / contrast_norm)
            self.embeddings *= np.maximum(
                1 - rates * penalties / (_lengths(self.embeddings) + 1e-12), 0
            )[:, None]
            self.output -= (
                config.output_rate
                * decay
                * np.divide(*output_adam.observe(np.outer(contrast_grad, class_signs)))
            )
            bias_grad = errors.sum() + word_errors.sum()
            self.bias -= (
                config.bias_rate
                * decay
                * np.divide(*bias_adam.observe(bias_grad * class_signs))
            )


class _Adam:
    """Tracks the moving average and root mean square of a gradient (Kingma and Ba, 2015)."""

    def __init__(self) -> None:
        self._mean = self._square = self._weight = 0.0

    def observe(self, gradient: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self._mean = 0.9 * self._mean + 0.1 * gradient
        self._square, self._weight = (
            0.99 * self._square + 0.01 * gradient**2,
            0.99 * self._weight + 0.01,
        )
        return self._mean, np.sqrt(self._square / self._weight) + 1e-12


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))


def _gradient_noise(batches: Sequence[Bags]) -> np.ndarray:
    """Estimate the standard error of each row's gradient, modeling its occurrences as Poisson counts."""
    n_texts = sum(len(bags.sizes) for bags in batches)
    variances = sum(bags.spread(1 / bags.sizes) for bags in batches)
    return np.sqrt(variances + 2 * variances.mean()) / n_texts


def _subword_rows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened embedding row indices of all distinct words, and each word's offset into them."""
    delimited = pc.binary_join_element_wise("<", words.distinct, ">", "")
    chars = np.frombuffer(
        to_flat_bytes(delimited)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(delimited).to_numpy()
    word_starts = sizes_to_offsets(lengths)[:-1]
    remaining = -ranges(-lengths, lengths)

    # One matrix row per character, holding the whole word (if any) and the n-grams that start there.
    rows, valid = (
        np.zeros((len(chars), 1 + len(GRAM_SIZES)), dtype) for dtype in (np.int32, bool)
    )
    rows[word_starts, 0], valid[word_starts, 0] = (
        words.distinct_hashes() & (NUM_HASH_BUCKETS - 1),
        True,
    )
    ngram_hashes = np.zeros(len(chars), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        ngram_hashes = mix_hash64(ngram_hashes + np.roll(chars, 1 - size))
        if size in GRAM_SIZES:
            column = 1 + GRAM_SIZES.index(size)
            rows[:, column], valid[:, column] = (
                ngram_hashes & (NUM_HASH_BUCKETS - 1),
                remaining >= size,
            )
    return rows[valid], sizes_to_offsets(
        1 + sum(np.maximum(lengths - size + 1, 0) for size in GRAM_SIZES)
    )
