"""Bloom prefilters that drop most rows of unlisted subjects at the scan, for id lists of any size.

Spark pushes a semi join below an aggregate only if it can broadcast the list, but always pushes down a plain predicate.
A large list is therefore first reduced to a Bloom filter of bounded size, leaving the exact join only the matches and
a few false positives. Each id has all its bits in one word (Putze et al., "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007), so a membership test is one lookup, and the filter is built by a plain aggregate.
"""

import math
from functools import reduce
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# The false positive rate is about 1 in 200. Size is capped at 16 MB (8 million ids); more ids only raise that rate.
BITS_PER_ID, MAX_WORDS = 16, 1 << 21

_WORD_BITS, _BITS_SET = 64, 4
_filter_cache: WeakKeyDictionary[DataFrame, dict[str, Column]] = WeakKeyDictionary()


def build_membership_prefilter(
    df: DataFrame, lookup_df: DataFrame, key: str = "empi"
) -> Column:
    """Build a predicate matching all rows of ``df`` whose ``key`` is in ``lookup_df``, plus a few false positives.

    Returns a literal true where a filter would be unnecessary or unsafe: if Spark can broadcast ``lookup_df``, or if
    comparing the ids requires an implicit cast. The filter is cached per ``lookup_df`` and reused across tables.
    """
    if (
        fits_broadcast(lookup_df.select(key))
        or df.schema[key].dataType != lookup_df.schema[key].dataType
    ):
        return lit(True)
    predicates = _filter_cache.setdefault(lookup_df, {})
    if key not in predicates:
        predicates[key] = build_bloom_filter(lookup_df, key)
    return predicates[key]


def build_bloom_filter(
    lookup_df: DataFrame, key: str, max_words: int = MAX_WORDS
) -> Column:
    """Build a Bloom filter predicate on ``key`` from ``lookup_df``. Tasks receive the filter as a scalar subquery."""
    n_words = min(
        max(math.ceil(lookup_df.count() * BITS_PER_ID / _WORD_BITS), 1), max_words
    )
    key_hash = xxhash64(key)
    word_index = (shiftrightunsigned(key_hash, 32) % n_words).cast("int")
    bit_positions = (
        shiftright(key_hash, 6 * i).bitwiseAND(_WORD_BITS - 1).cast("int")
        for i in range(_BITS_SET)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    word_masks = (
        lookup_df.groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    bloom_filter = lookup_df.sparkSession.createDataFrame(
        pa.table({"bloom_filter": [words]})
    ).scalar()
    return bitwise_not(get(bloom_filter, word_index)).bitwiseAND(mask) == 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )
