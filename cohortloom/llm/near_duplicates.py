"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Identical texts are collapsed into one node. Shingles are ranked by document frequency (``shingle_counts``), each
text is indexed by its prefix signatures (``prefixes``), and texts that share a signature are verified on their full
shingle sets and merged into connected components (``linking``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    first,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    spark_partition_id,
    struct,
    to_json,
    when,
)

from cohortloom.errors import InputError
from cohortloom.llm.arrays import sizes_to_offsets, sizes_to_run_ids, run_sums
from cohortloom.llm.linking import PARITY_LANES, find_similarity_components
from cohortloom.llm.prefixes import is_unique, signatures
from cohortloom.llm.shingle_counts import map_ranked_sets
from cohortloom.llm.tasks import (
    doc_id_sort_key,
    select_id_and_text,
    named,
    unique_column_name,
    stored,
    text_digest,
    sanitize_text,
)
from cohortloom.operators.joins import join_details

_INDEX_SCHEMA = "node long, size int, shared array<long>, signatures array<struct<key: long, spent: int>>, parities array<long>"


def with_near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum id reachable via pairs at least ``percent`` similar.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text's shingles are its distinct sequences of
    ``width`` words, identified by a 60-bit hash; a shorter text has one shingle. A null or blank text has none and
    forms its own group. Each row is grouped by its full text regardless of its id, and a group with only null ids
    gets a null id. Existing columns with either output name are overwritten. Empty input returns no rows.
    """
    texts = _cluster_distinct_texts(docs, width, percent)
    min_ids = texts.groupBy("component").agg(F.min("doc_id").alias("least_id"))
    digest, size, min_id = temp_cols = [
        unique_column_name(docs, name) for name in ("digest", "size", "least_id")
    ]
    groups = (
        join_details(texts, min_ids, ["component"])
        .select("digest", "size", "least_id")
        .toDF(*temp_cols)
    )
    output_cols = {
        "n_shingles": col(size).cast("long"),
        "component_id": when(col(size) > 0, col(min_id)).otherwise(
            col("doc_id").cast("long")
        ),
    }
    return (
        docs.withColumn(digest, text_digest())
        .join(groups, digest, "left")
        .withColumns(output_cols)
        .drop(*temp_cols)
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row per ``with_near_duplicate_groups`` group, choosing one with the minimum id.

    Rows with null or blank text are not grouped and are all kept.
    """
    sort_key = struct(doc_id_sort_key().alias("doc_order"), "digest")
    keys_to_keep = (
        _cluster_distinct_texts(docs, width, percent)
        .groupBy("component")
        .agg(F.min(sort_key).alias("place"))
    )

    # Deduplicate on id and text. Blank rows collapse only with exact duplicates from the same input partition, and
    # are expanded back afterwards. Grouping by the join keys avoids shuffling the texts again for the join.
    row = struct(*map(named, docs.columns))
    has_words = sanitize_text().rlike(r"\S")
    salted_row = concat(spark_partition_id().cast("string"), to_json(row))
    digest = when(has_words, text_digest()).otherwise(
        sha2(salted_row, 256).cast("binary")
    )
    rows = docs.select(doc_id_sort_key(), digest, row, ~has_words).toDF(
        "doc_order", "digest", "row", "blank"
    )
    rows = rows.groupBy("doc_order", "digest").agg(
        first("row").alias("row"), count_if("blank").alias("blank")
    )
    flagged = rows.join(
        keys_to_keep.select("place.*", lit(1).alias("kept")),
        ["doc_order", "digest"],
        "left",
    )
    n_copies = coalesce("kept", "blank")
    return (
        flagged.filter(n_copies > 0)
        .select("row", explode(sequence(lit(1), n_copies)))
        .select("row.*")
    )


def _cluster_distinct_texts(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return the ``digest``, minimum ``doc_id``, shingle set ``size`` and ``component`` of each distinct text."""
    if width < 1 or not 1 <= percent <= 100:
        raise InputError(
            "shingles need at least one word, and the similarity is a percentage from 1 to 100"
        )
    distinct_texts = (
        select_id_and_text(docs).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    )
    metadata = {
        "node": monotonically_increasing_id(),
        "digest": text_digest(),
        "n_bytes": octet_length("text"),
    }
    texts = stored(distinct_texts.withColumns(metadata), "texts")
    index = stored(
        map_ranked_sets(texts, width, partial(_index, percent), _INDEX_SCHEMA),
        "signatures",
    )
    clustered = texts.join(index, "node").join(
        find_similarity_components(index, percent), "node", "left"
    )
    component = coalesce("component", "node").alias("component")
    return stored(clustered.select("digest", "doc_id", "size", component), "groups")


def _index(
    percent: int, nodes: pa.Array, tokens: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Compute each text's set size and signatures, plus shared tokens and their parities if it has signatures."""
    rows, keys, spent = signatures(tokens, offsets, percent)
    sizes = np.diff(offsets)
    counts = np.bincount(rows, minlength=len(nodes))
    order = np.argsort(rows, kind="stable")
    signature_structs = pa.StructArray.from_arrays(
        [keys[order], spent[order]], ["key", "spent"]
    )
    shared_mask = np.repeat(counts > 0, sizes) & ~is_unique(tokens)
    n_shared = run_sums(shared_mask, offsets)
    tokens = tokens[shared_mask].view(np.int64)
    n_bits = 64 * PARITY_LANES
    bit_counts = np.bincount(
        sizes_to_run_ids(n_shared) * n_bits + tokens % n_bits,
        minlength=len(nodes) * n_bits,
    )
    parities = np.packbits(bit_counts % 2 == 1).view(np.int64)
    lists = (
        (n_shared, tokens),
        (counts, signature_structs),
        (np.full(len(nodes), PARITY_LANES), parities),
    )
    return (
        nodes,
        sizes,
        *(
            pa.LargeListArray.from_arrays(sizes_to_offsets(lengths), values)
            for lengths, values in lists
        ),
    )
