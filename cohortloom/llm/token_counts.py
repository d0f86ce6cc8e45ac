"""Exact token counts with a fast path for single-token strings.

A vocabulary entry does not always encode to one token, because the BPE merges may never produce it. The entries
that round-trip to their own id are therefore verified once, before the job starts. A pre-token that matches one of
them counts as 1 by lookup, and only the rest go through the merges. No shuffle is required.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cohortloom.llm.arrays import ArrowCache
from cohortloom.llm.tasks import with_text_columns
from cohortloom.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    Encoder,
    read_tokenizer_json,
)


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, limit: int = 512
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit``, which is true when the token count exceeds ``limit``.

    BOS and EOS tokens are not counted; a special token that appears in the text counts as 1, as in ``tokenizers``.
    Null or empty text has zero tokens. Each row is counted independently, regardless of its id or length. Existing
    columns with the three output names are overwritten.
    """
    definition = read_tokenizer_json(tokenizer_path)
    whole_ids = prove_whole_tokens(definition)

    def count_batch(texts: pa.Array) -> tuple:
        return pc.binary_length(texts), _get_worker_counter(
            definition, whole_ids
        ).count(texts)

    counts_df = with_text_columns(
        docs, count_batch, "n_bytes long, n_tokens long", size=TOKENIZER_SLICE_BYTES
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > limit)


@lru_cache(maxsize=4)
def prove_whole_tokens(definition: str) -> tuple[int, ...]:
    """Return the token ids whose decoded text encodes back to exactly that id."""
    tokenizer = Encoder(definition).library
    ids = sorted(tokenizer.get_vocab().values())
    encodings = (
        tokenizer.encode(
            _decode_token(tokenizer, token_id), add_special_tokens=False
        ).ids
        for token_id in ids
    )
    return tuple(
        token_id for token_id, encoded in zip(ids, encodings) if encoded == [token_id]
    )


class TokenCounter:
    """Counts tokens in batches of texts, using the ids returned by ``prove_whole_tokens`` as a fast path."""

    def __init__(self, definition: str, whole_ids: tuple[int, ...]):
        self._encoder = Encoder(definition)
        self._library = tokenizer = self._encoder.library
        self._model = tokenizer.model
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        added = tokenizer.get_added_tokens_decoder()
        self._added = re.compile(
            "|".join(re.escape(token.content) for token in added.values()) or "(?!)",
            re.I,
        )

        text_by_id = {
            token_id: _decode_token(tokenizer, token_id) for token_id in whole_ids
        }
        self._whole_texts = pa.array(text_by_id.values(), pa.string())
        self._whole_pre_tokens = {
            pre_token
            for token_id, text in text_by_id.items()
            if token_id not in added
            for pre_token in self._pre_tokens(text)
        }
        self._merged = ArrowCache(self._count_pieces, pa.int32())

    def count(self, texts: pa.Array) -> np.ndarray:
        pieces = self._encoder.pieces(texts)
        is_whole_token = pc.is_in(
            pieces.distinct, value_set=self._whole_texts
        ).to_numpy(zero_copy_only=False)
        token_counts = np.ones(len(is_whole_token), np.int32)
        token_counts[~is_whole_token] = self._merged.lookup(
            pieces.distinct.filter(~is_whole_token)
        ).to_numpy()
        return pieces.totals(token_counts)

    def _count_pieces(self, pieces: pa.Array) -> pa.Array:
        return pa.array(
            map(self._count_piece, pieces.to_numpy(zero_copy_only=False)), pa.int32()
        )

    def _count_piece(self, piece: str) -> int:
        """Count the tokens in a piece, trying the fast path on each pre-token. Most pieces contain only one."""
        if self._added.search(piece):
            return len(self._library.encode(piece, add_special_tokens=False))
        whole_tokens = self._whole_pre_tokens
        tokenize = self._model.tokenize
        return sum(
            1 if pre_token in whole_tokens else len(tokenize(pre_token))
            for pre_token in self._pre_tokens(piece)
        )

    def _pre_tokens(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [
            pre_token for pre_token, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str, whole_ids: tuple[int, ...]) -> TokenCounter:
    return TokenCounter(definition, whole_ids)


def _decode_token(tokenizer: Tokenizer, token_id: int) -> str:
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None) or ""
    return tokenizer.decode([token_id], skip_special_tokens=False).removesuffix(suffix)
