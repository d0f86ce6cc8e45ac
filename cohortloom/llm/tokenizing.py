"""Cached tokenization that produces the same ids as the ``tokenizers`` library at a fraction of the cost.

Texts are split into pieces at positions guaranteed to be pre-token boundaries regardless of context. Pieces can
then be encoded independently, so each worker calls the library only on a cache miss.
"""

import json
import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cohortloom.errors import InputError
from cohortloom.llm.arrays import (
    ArrowCache,
    Words,
    byte_class,
    from_flat_bytes,
    to_flat_bytes,
    sizes_to_offsets,
)

TOKENIZER_SLICE_BYTES = 4 << 20

_SPACE = byte_class(b" \t\n\r")
_ALPHANUMERIC = byte_class((string.ascii_letters + string.digits).encode())
_VISIBLE = byte_class(bytes(range(0x21, 0x7F)))

# The word-level BPE split pattern, and the normalizers whose context never crosses whitespace or punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InputError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def read_tokenizer_json(path: str) -> str:
    """Read a ``tokenizers`` JSON file. Its text is serialized with the tasks, so executors do not need the file."""
    if not path.endswith(".json"):
        raise InputError(f"{path} is not a JSON file of the tokenizers library")
    return Path(path).read_text(encoding="utf-8")


class Encoder:
    """A tokenizer that does not add special tokens, truncate or pad."""

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self._breaks = byte_class(_get_boundary_bytes(self.library))
        self._memo = ArrowCache(self._encode_pieces, pa.list_(pa.uint32()))

    def pieces(self, texts: pa.Array) -> Words:
        """Split texts before whitespace that follows a visible character, and before punctuation that ends a word.

        Non-ASCII characters are classified by their UTF-8 lead byte. Ambiguous boundaries are skipped, which is
        safe because it only makes a piece longer.
        """
        data, offsets = to_flat_bytes(texts)
        candidates = np.flatnonzero(self._breaks[data])
        prev1, prev2, prev3 = (
            data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
        )
        after_latin_letter = (prev2 == 0xC3) & (prev1 != 0x97) & (prev1 != 0xB7)
        after_visible = (
            _VISIBLE[prev1]
            | ((prev2 >= 0xC3) & (prev2 <= 0xDF))
            | (prev3 == 0xE0)
            | (prev3 >= 0xE4)
        )
        is_safe = np.where(
            _SPACE[data[candidates]],
            after_visible,
            _ALPHANUMERIC[prev1] | after_latin_letter,
        )

        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[is_safe]] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = pc.dictionary_encode(
            from_flat_bytes(data, boundaries, pa.string())
        )
        return Words(
            dict_encoded.dictionary,
            dict_encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        pieces = self.pieces(texts)
        encoded = self._memo.lookup(pieces.distinct).take(pieces.codes)
        offsets = encoded.offsets.to_numpy()[pieces.offsets].astype(np.int64)
        return np.insert(
            encoded.flatten().to_numpy(), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        piece_texts = pieces.to_numpy(zero_copy_only=False).tolist()
        encoding = self.library.encode(
            piece_texts, is_pretokenized=True, add_special_tokens=False
        )
        sizes = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(pieces)
        )
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes).astype(np.int32), np.array(encoding.ids, np.uint32)
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return the per-process encoder, so that its cache is reused across tasks."""
    return Encoder(definition)


def _get_boundary_bytes(tokenizer: Tokenizer) -> bytes:
    """Return the bytes before which text may be split, or empty bytes if the tokenizer config is not recognized."""
    first_step, *remaining_steps = _get_component_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [{}]

    def is_plain_byte_level(step: dict) -> bool:
        return step.get("type") == "ByteLevel" and not step["add_prefix_space"]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        (
            first_step == _WORD_SPLIT
            or (is_plain_byte_level(first_step) and first_step["use_regex"])
        )
        and all(map(is_plain_byte_level, remaining_steps))
        and all(
            step in _LOCAL_NORMALIZERS
            for step in _get_component_steps(tokenizer.normalizer, "normalizers")
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        )
    )
    reserved_chars = "".join(token.content for token in added_tokens)
    return bytes(
        ord(char)
        for char in " \t\n\r" + string.punctuation
        if is_supported and char not in reserved_chars
    )


def _get_component_steps(component: object | None, steps_key: str) -> list[dict]:
    if component is None:
        return []
    config = json.loads(component.__getstate__())
    return config.get(steps_key, [config])
