"""Pack documents into training sequences without splitting documents that fit in one sequence.

A full-length piece gets its own sequence. Shorter pieces are stratified by length into pools of bounded size, so
each pool has the length distribution of the corpus and packs almost as well as the whole corpus would. Each pool
is optimized by an island-model grouping genetic algorithm. An epoch is one Spark stage, and the following shuffle
migrates each island's best packing to the next island. The search uses only lengths; token ids are shuffled once,
in the final join.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from cohortloom.errors import InputError, require_columns
from cohortloom.llm.arrays import (
    from_flat_bytes,
    sizes_to_offsets,
    sizes_to_run_ids,
    ranges,
)
from cohortloom.llm.packing_search import PackingIsland
from cohortloom.llm.tasks import (
    select_id_and_text,
    map_batches,
    unique_column_name,
    stored,
    get_shuffle_partitions,
    text_slices,
)
from cohortloom.llm.tokenizing import (
    TOKENIZER_SLICE_BYTES,
    read_tokenizer_json,
    worker_encoder,
)

_LENGTH_SALT_BUCKETS = 16


@dataclass(frozen=True)
class SearchConfig:
    """Genetic algorithm settings. ``children`` is the number of offspring per island per epoch."""

    pool_size: int = 4096
    islands: int = 3
    population: int = 4
    epochs: int = 3
    children: int = 30
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 1024
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split the result into pieces of ``capacity`` tokens.

    Only the first piece of a document may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start``,
    ``length`` and ``ids`` (little-endian uint32). Null or empty text produces one piece containing only ``end_id``.
    Every row is processed, including rows with null or duplicate ids. Other columns are ignored.
    """
    if capacity < 1:
        raise InputError("a sequence must hold at least one token")
    tokenizer_json = read_tokenizer_json(tokenizer_path)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in text_slices(batches, TOKENIZER_SLICE_BYTES):
            ids, offsets = worker_encoder(tokenizer_json).encode(batch["text"], end_id)
            n_extra_pieces, remainders = np.divmod(np.diff(offsets) - 1, capacity)
            doc_idx = sizes_to_run_ids(n_extra_pieces + 1)
            piece_idx = ranges(0, n_extra_pieces + 1)
            stops = remainders[doc_idx] + 1 + piece_idx * capacity
            lengths = np.minimum(stops, capacity)
            id_bytes = from_flat_bytes(
                ids.astype("<u4", copy=False), sizes_to_offsets(lengths) * ids.itemsize
            )
            yield batch["doc_id"].take(
                doc_idx
            ), piece_idx, stops - lengths, lengths, id_bytes

    return map_batches(
        select_id_and_text(docs),
        split_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack(
    pieces: DataFrame, capacity: int = 1024, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Assign each piece to a sequence by adding ``sequence_id`` and ``offset`` columns.

    Raises ``InputError`` unless every ``length`` is between 1 and ``capacity``. Every row is assigned, including
    duplicates, and the pieces of a sequence are contiguous from offset 0. Rows of equal length are interchangeable.
    Existing columns with the two output names are overwritten. Empty input returns an empty DataFrame.
    """
    require_columns(pieces, ["length"], "the pieces")
    row_id_col = unique_column_name(pieces, "row")
    indexed = stored(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        ),
        "pieces",
    )
    length = col("length")
    is_valid = coalesce(length.between(1, capacity), lit(False))
    n_short, n_invalid = indexed.agg(
        count_if(length < capacity), count_if(~is_valid)
    ).first()
    if n_invalid:
        raise InputError(f"{n_invalid} pieces have no length from 1 to {capacity}")

    short_pieces = indexed.filter(length < capacity)
    n_pools = max(math.ceil(n_short / search.pool_size), 1)
    pools = stored(
        _assign_pools(
            short_pieces.select(col(row_id_col).alias("row"), length.cast("int")),
            n_pools,
        ),
        "pools",
    )
    best_packings = pools.join(
        _find_best_packings(pools, n_pools, capacity, search), "pool"
    )
    placements = map_batches(
        best_packings,
        partial(_place, n_pools),
        f"{row_id_col} long, sequence_id long, offset long",
    )
    full_piece_cols = {
        "sequence_id": col(row_id_col) + n_pools * search.pool_size,
        "offset": lit(0).cast("long"),
    }
    return (
        indexed.filter(length == capacity)
        .withColumns(full_piece_cols)
        .unionByName(short_pieces.join(placements, row_id_col))
        .drop(row_id_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    Null and duplicate ids are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    piece_cols = col("pieces.doc_id").alias("doc_ids"), col("pieces.offset").alias(
        "offsets"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select("sequence_id", ids.alias("ids"), *piece_cols)
    )


def _assign_pools(items: DataFrame, n_pools: int) -> DataFrame:
    """Assign items to pools round-robin in length order. Returns each ``pool`` with its ``rows`` and ``lengths``.

    Row numbers are computed within salted buckets of each length, which spreads a skewed length across tasks. Only
    the bucket counts go through a single-partition window, and their number is bounded regardless of input size.
    """
    n_salt_buckets = max(get_shuffle_partitions(items) // 4, _LENGTH_SALT_BUCKETS)
    bucket_keys = ["length", "slice"]
    salted = items.withColumn("slice", pmod(xxhash64("row"), lit(n_salt_buckets)))
    n_preceding = F.sum("count").over(Window.orderBy(*bucket_keys)) - col("count")
    bucket_offsets = (
        salted.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, n_preceding.alias("before"))
    )
    global_rank = col("before") + row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("row")
    )
    assigned = salted.join(bucket_offsets, bucket_keys).select(
        (global_rank % n_pools).alias("pool"), struct("length", "row").alias("item")
    )
    pools = assigned.groupBy("pool").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return pools.select(
        "pool", col("items.row").alias("rows"), col("items.length").alias("lengths")
    )


def _find_best_packings(
    pools: DataFrame, n_pools: int, capacity: int, search: SearchConfig
) -> DataFrame:
    """Return the ``bins`` of the lowest-cost final packing across the islands of each ``pool``."""
    n_partitions = min(get_shuffle_partitions(pools), n_pools * search.islands)
    island = explode(sequence(lit(0), lit(search.islands - 1))).alias("island")
    state = pools.select(
        "pool", island, "lengths", array().cast("array<array<int>>").alias("packings")
    )
    for epoch in range(search.epochs):
        agg_exprs = first("lengths").alias("lengths"), flatten(
            collect_list("packings")
        ).alias("packings")
        # Set the partition count explicitly because these rows are small but expensive to process.
        islands = (
            state.repartition(n_partitions, "pool", "island")
            .groupBy("pool", "island")
            .agg(*agg_exprs)
        )
        schema = "pool long, island int, lengths array<int>, packings array<array<int>>, cost double"
        state = map_batches(
            islands, partial(_run_epoch, capacity, search, epoch), schema
        )
    return state.groupBy("pool").agg(
        F.min(struct("cost", col("packings")[0].alias("bins")))["bins"].alias("bins")
    )


def _run_epoch(
    capacity: int, search: SearchConfig, epoch: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Evolve each island, keep its survivors, and migrate a copy of the best to the next island in the ring."""
    for batch in batches:
        for pool_id, island_id, lengths, input_packings in zip(*batch.columns):
            pool_id = pool_id.as_py()
            island_id = island_id.as_py()
            lengths = lengths.values.to_numpy()
            island = PackingIsland(
                lengths, capacity, (search.seed, pool_id, island_id, epoch)
            )
            packings = [
                bins.values.to_numpy() for bins in input_packings
            ] or island.founders(search.population)
            survivors = [
                bins.astype(np.int32)
                for bins in island.evolve(packings, search.population, search.children)
            ]
            target_islands = [island_id, (island_id + 1) % search.islands]
            yield [pool_id] * 2, target_islands, [lengths] * 2, [
                survivors,
                survivors[:1],
            ], [island.cost(survivors[0])] * 2


def _place(n_pools: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for pool_id, *list_scalars in zip(
            *batch.select(["pool", "rows", "lengths", "bins"]).columns
        ):
            row_ids, lengths, bins = (
                scalar.values.to_numpy() for scalar in list_scalars
            )
            order = np.argsort(bins, kind="stable")
            bins = bins[order].astype(np.int64)
            offsets = sizes_to_offsets(lengths[order])
            yield row_ids[order], bins * n_pools + pool_id.as_py(), offsets[
                :-1
            ] - offsets[np.searchsorted(bins, bins)]
