"""Join helpers that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.session import materialize

# Maximum number of keys to push down to the scan as an IN filter.
MAX_IN_LIST_KEYS = 20_000

# A narrow table known to have at most this many rows gets a broadcast hint.
MAX_BROADCAST_ROWS = 250_000

# Maximum number of eight-word blocks in a Bloom filter, 32 MB in total. The false positive rate is 0.1% at 32 keys
# per block, 3% at 64 and 30% at 128.
MAX_FILTER_BLOCKS = 2**19
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    No join hint is set: Spark broadcasts the lookup table if it is small, and otherwise splits the skewed fact
    partitions. Splitting requires the join to have its own shuffles, and null-safe key equality prevents it from
    sharing them with an upstream or downstream aggregation on the same keys. ``where`` is an extra join condition.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            [*(f"{key} <=> {alias}" for key, alias in aliases.items()), f"({where})"]
        )
    )
    return fact_df.join(
        lookup_df.withColumnsRenamed(aliases), join_condition, how
    ).drop(*aliases.values())


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if the row count bound ``at_most`` is small enough, to avoid shuffling the other side."""
    return F.broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def materialize_with_broadcast_hint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is expected to be small, and add a broadcast hint if its row count allows."""
    materialized_df = materialize(df)
    return broadcast_if_small(materialized_df, materialized_df.count())


def sparse_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: Literal["inner", "left_semi", "left_anti"] = "inner",
) -> DataFrame:
    """Run a selective ``lookup`` of a wide ``fact_df`` in a narrow ``lookup_df``, without shuffling unmatched rows.

    The lookup table is broadcast if its row count allows. Otherwise a Bloom filter of its keys is broadcast to
    prefilter the fact rows. In that case an anti join scans ``fact_df`` twice, so it should be materialized. The
    filter hashes the join keys, so they must have the same types on both sides.
    """
    if fact_df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(keys)} must have the same types in both tables"
        )
    lookup_df = materialize(lookup_df)
    n_rows = lookup_df.count()
    if n_rows <= MAX_BROADCAST_ROWS:
        return lookup(fact_df, F.broadcast(lookup_df), keys, how)
    bloom_df, might_contain = _build_bloom_filter(
        lookup_df, keys, min(n_rows // _KEYS_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
    )
    joined_df = lookup(
        fact_df.join(bloom_df, might_contain, "left_semi"), lookup_df, keys, how
    )
    return (
        joined_df.union(fact_df.join(bloom_df, might_contain, "left_anti"))
        if how == "left_anti"
        else joined_df
    )


def _build_bloom_filter(
    df: DataFrame, keys: Sequence[str], n_blocks: int
) -> tuple[DataFrame, Column]:
    """Return a split-block Bloom filter of the keys as a broadcast DataFrame, and the join condition that probes it.

    Each key sets one bit in each word of one block. Spark's built-in runtime filters do not support anti joins or
    null keys.
    """
    key_hash = F.xxhash64(*keys)
    block_id = F.pmod(F.xxhash64(key_hash), F.lit(n_blocks))
    masks = {
        f"_filter_word_{word}": F.call_function(
            "shiftleft", F.lit(1).cast("long"), _extract_bit_index(key_hash, word)
        )
        for word in range(_BLOCK_WORDS)
    }
    bloom_df = df.groupBy(block_id.alias("_filter_block")).agg(
        *(F.bit_or(mask).alias(name) for name, mask in masks.items())
    )
    might_contain = block_id == F.col("_filter_block")
    for name, mask in masks.items():
        might_contain &= F.col(name).bitwiseAND(mask) != 0
    return F.broadcast(bloom_df), might_contain


def _extract_bit_index(key_hash: Column, word_index: int) -> Column:
    return F.shiftright(key_hash, 6 * word_index).bitwiseAND(63).cast("int")


def filter_by_keys(
    fact_df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_IN_LIST_KEYS
) -> DataFrame:
    """Keep the rows of ``fact_df`` whose integer or string ``key`` appears in ``keys_df``.

    Up to ``max_keys`` keys are pushed down as an IN filter, which lets Parquet skip row groups. Longer key lists
    fall back to a semi join.
    """
    keys_df = keys_df.select(key).filter(f"{key} IS NOT NULL")
    key_values = [row[0] for row in keys_df.limit(max_keys + 1).collect()]
    if len(key_values) > max_keys:
        return lookup(fact_df, keys_df, [key], "left_semi")
    return fact_df.filter(
        f"{key} IN ({', '.join(map(_to_sql_literal, sorted(set(key_values)))) or 'NULL'})"
    )


def _to_sql_literal(key: int | str) -> str:
    """Format a key as a SQL literal. This avoids ``Column.isin``, which makes one JVM call per key."""
    is_sql_safe = isinstance(key, int) or re.fullmatch(r"[\w./-]*", key, re.ASCII)
    return repr(key) if is_sql_safe else f"string(X'{key.encode().hex()}')"
