"""Read and write a corpus as compressed token id files that give training data loaders random access.

Each file contains complete documents and has the following little-endian layout:

    data: the concatenated token ids, in patched frame-of-reference (PFOR) blocks
    block index: the byte offset of each block, plus the end offset of the last, 8 bytes each
    document index: each document's id (8 bytes), id validity flag (1 byte) and token count (8 bytes)
    footer: the block count and document count, 8 bytes each, and the magic bytes ``PFORIDS1``

Reading the manifest's files in name order yields the corpus in ``doc_id`` order.
"""

import struct
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cohortloom.errors import InputError
from cohortloom.llm.arrays import from_flat_bytes, sizes_to_offsets, row_slices
from cohortloom.llm.patched_blocks import BLOCK_SIZE, decode_blocks, encode_blocks
from cohortloom.llm.task_files import (
    TaskFolder,
    repartition_manifest,
    part_name,
    read_manifest,
    write_files,
)
from cohortloom.llm.tasks import select_id_and_text, map_batches, text_slices
from cohortloom.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    read_tokenizer_json,
    worker_encoder,
)

_MAGIC = b"PFORIDS1"
_FOOTER = struct.Struct("<qq8s")
_BLOCK_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_READ_BATCH_TOKENS = 1 << 18


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    percentile: float = 90,
    file_tokens: int = 1 << 27,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to the new directory ``path`` in ``doc_id`` order.

    Each block's bit width fits ``percentile`` percent of its ids. A task rolls over to a new file once the current
    one reaches ``file_tokens`` tokens; documents are never split across files. Null or empty text produces only
    ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by text hash, and null ids sort last. Other
    columns are ignored, and empty input produces an empty manifest.
    """
    if not 0 <= percentile <= 100:
        raise InputError("the percentile must be between 0 and 100")
    definition = read_tokenizer_json(tokenizer_path)

    def write_partition(
        folder: TaskFolder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple]:
        slices = text_slices(batches, min(TOKENIZER_SLICE_BYTES, file_tokens))
        for file_index, first_slice in enumerate(slices):
            file_name = part_name(file_index, ".ids")
            with folder.create(file_name) as stream:
                writer = TokenFileWriter(stream, percentile)
                for batch in chain([first_slice], slices):
                    writer.add(
                        batch["doc_id"],
                        *worker_encoder(definition).encode(batch["text"], end_id)
                    )
                    if writer.n_tokens >= file_tokens:
                        break
                writer.finish()
            yield [file_name], [writer.n_tokens]

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_files(sorted_df, path, write_partition, "file string, n_tokens long")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of little-endian unsigned 32-bit integers.
    """
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("file"))
    files_df = read_manifest(spark, path).select(
        "file", (cumulative_tokens - col("n_tokens")).alias("start")
    )
    read_partition = partial(_read_documents, TaskFolder.at(spark, path))
    return map_batches(
        repartition_manifest(files_df),
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


class TokenFileWriter:
    """Streams documents to a single file, buffering only the index and a partial block of token ids."""

    def __init__(self, stream: pa.NativeFile, percentile: float):
        self._stream = stream
        self._percentile = percentile
        self._waiting = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents = bytearray()
        self.n_tokens = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> None:
        doc_entries = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        doc_entries["doc_id"] = doc_ids.fill_null(0).to_numpy()
        doc_entries["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        doc_entries["n_tokens"] = np.diff(offsets)
        self._documents += doc_entries.tobytes()
        self.n_tokens += len(ids)
        ids = np.r_[self._waiting, ids]
        full_blocks, self._waiting = np.split(ids, [len(ids) - len(ids) % BLOCK_SIZE])
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        self._write_blocks(self._waiting)
        block_offsets = sizes_to_offsets(np.concatenate(self._block_sizes)).astype(
            _BLOCK_OFFSET_DTYPE
        )
        footer = _FOOTER.pack(
            len(block_offsets) - 1,
            len(self._documents) // _DOCUMENT_DTYPE.itemsize,
            _MAGIC,
        )
        self._stream.write(block_offsets.tobytes() + self._documents + footer)

    def _write_blocks(self, ids: np.ndarray) -> None:
        data, sizes = encode_blocks(ids, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(sizes)


class TokenFile:
    """Random-access reader for a token file. Document ``i`` spans the token range ``[offsets[i], offsets[i + 1])``."""

    def __init__(self, source: pa.NativeFile):
        footer_offset = source.size() - _FOOTER.size
        footer = (
            source.read_at(_FOOTER.size, footer_offset) if footer_offset >= 0 else b""
        )
        if not footer.endswith(_MAGIC):
            raise InputError("not a complete token file")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        index_size = (
            n_blocks + 1
        ) * _BLOCK_OFFSET_DTYPE.itemsize + n_documents * _DOCUMENT_DTYPE.itemsize
        index = source.read_at(index_size, footer_offset - index_size)
        self._source = source
        self._block_starts = np.frombuffer(index, _BLOCK_OFFSET_DTYPE, n_blocks + 1)
        doc_entries = np.frombuffer(
            index, _DOCUMENT_DTYPE, offset=self._block_starts.nbytes
        )
        self.doc_ids = pa.array(
            doc_entries["doc_id"].copy(), mask=~doc_entries["has_id"]
        )
        self.offsets = sizes_to_offsets(doc_entries["n_tokens"])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``, reading only the blocks that contain them."""
        stop = min(stop, self.offsets[-1])
        if start >= stop:
            return np.empty(0, np.uint32)
        block_offsets = self._block_starts[
            start // BLOCK_SIZE : (stop - 1) // BLOCK_SIZE + 2
        ]
        data = np.frombuffer(
            self._source.read_at(
                block_offsets[-1] - block_offsets[0], block_offsets[0]
            ),
            np.uint8,
        )
        return decode_blocks(data, block_offsets[:-1] - block_offsets[0])[
            start % BLOCK_SIZE :
        ][: stop - start]


def _read_documents(
    folder: TaskFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with folder.open(entry["file"]) as source:
            token_file = TokenFile(source)
            for doc_slice in row_slices(token_file.offsets, _READ_BATCH_TOKENS):
                offsets = token_file.offsets[doc_slice.start : doc_slice.stop + 1]
                ids = token_file.ids(offsets[0], offsets[-1]).astype("<u4", copy=False)
                binary_ids = from_flat_bytes(ids, (offsets - offsets[0]) * ids.itemsize)
                yield token_file.doc_ids[doc_slice], entry["start"] + offsets[
                    :-1
                ], np.diff(offsets), binary_ids
