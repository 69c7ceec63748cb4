"""Ranks, row numbers and running totals that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.functions.numbers import array_literal
from nichegrid.session import materialize

# DataFrames known to have at most this many rows are numbered with a single-partition sort.
MAX_SINGLE_SORT_ROWS = 100_000

_NUM_SALTS = 64
_ROW_BITS = 33  # monotonically_increasing_id stores the row index within a partition in this many low bits


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    For small ``k``, Spark's window group limit prunes each group before the shuffle. For larger ``k``, groups are
    salted and each salt bucket is pruned first.
    """

    def take_top_k(candidates: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).filter(f"rank <= {k}")

    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_k(df, *keys, F.pmod(F.xxhash64(*df.columns), F.lit(_NUM_SALTS)))
    return take_top_k(df, *keys)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    at_most: int | None = None,
) -> DataFrame:
    """Add consecutive 0-based row numbers following ``order_by``, which must define a total order.

    Rows are range-partitioned and counted per partition. Each row number is the partition's offset plus the row's
    index within it. If the row count has a known small upper bound, pass it as ``at_most`` to use a plain window.
    """
    if at_most is not None and at_most <= MAX_SINGLE_SORT_ROWS:
        return df.withColumn(
            output_col, F.row_number().over(Window.orderBy(*order_by)).cast("long") - 1
        )
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.expr(f"int(shiftright({output_col}, {_ROW_BITS}))")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    return indexed_df.withColumn(
        output_col,
        array_literal(offsets, "bigint")[partition_id]
        + F.expr(f"{output_col} % {2**_ROW_BITS}"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_by: Sequence[Column | str],
    weight: str,
) -> DataFrame:
    """Add ``before``, the sum of ``weight`` over the preceding rows of each group, and the group's ``total``.

    ``band`` splits each group into ranges and must be non-decreasing along ``order_by``. Each band is sorted
    independently and offset by the sum of the preceding bands. ``df`` is read twice, so it should be deterministic
    and either materialized or cheap to recompute.
    """
    return with_running_totals(df, keys, band, order_by, {"": weight})


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    band: Column,
    order_by: Sequence[Column | str],
    weights: Mapping[str, str],
) -> DataFrame:
    """Apply ``with_running_total`` to several weights at once. Each key in ``weights`` prefixes its two output columns."""
    banded_df = df.withColumn("_band", band)
    group_window = Window.partitionBy(*keys)
    preceding_bands = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "_band")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    band_sums, offset_cols, output_cols = [], [], []
    for prefix, weight in weights.items():
        band_sums.append(F.expr(f"sum({weight}) AS _{prefix}weight"))
        offset_cols.append(
            F.coalesce(F.sum(f"_{prefix}weight").over(preceding_bands), F.lit(0)).alias(
                f"_{prefix}offset"
            )
        )
        offset_cols.append(
            F.sum(f"_{prefix}weight").over(group_window).alias(f"{prefix}total")
        )
        preceding_sum = F.coalesce(
            F.expr(f"sum({weight})").over(preceding_rows), F.lit(0)
        ) + F.col(f"_{prefix}offset")
        output_cols += [preceding_sum.alias(f"{prefix}before"), f"{prefix}total"]
    band_offsets = (
        banded_df.groupBy(*keys, "_band")
        .agg(*band_sums)
        .select(*keys, "_band", *offset_cols)
    )
    return banded_df.join(band_offsets, [*keys, "_band"]).select(
        *df.columns, *output_cols
    )
