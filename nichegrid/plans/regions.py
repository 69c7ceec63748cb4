"""Checklists of the taxa recorded inside user-supplied regions."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.operators.counts import is_usable, sightings, total
from nichegrid.operators.polygons import locate_in_regions
from nichegrid.session import materialize
from nichegrid.sinks.tables import write_tables
from nichegrid.sources.regions import parse_regions

log = logging.getLogger(__name__)

# Target number of records per task, regardless of the total input size.
TASK_RECORDS = 500_000

# Number of records sampled per task to estimate the partition count and detect skew.
_SAMPLES_PER_TASK = 100

_ENTRY_KEYS = ("feature_no", "aphia_id")
_CELL_KEYS = (*_ENTRY_KEYS, "lng", "lat")


def build_region_checklists(
    records: DataFrame, regions: DataFrame, taxa: DataFrame
) -> DataFrame:
    """Count the usable records, distinct datasets and distinct 0.1-degree cells per region and taxon.

    ``record_share`` is the fraction of the taxon's usable records that fall in the region. A record is counted in
    every region that contains its exact coordinates.
    """
    usable = records.filter(is_usable()).select(
        "dropped", "aphia_id", "dataset_id", "lng", "lat"
    )
    region_sightings = sightings(
        locate_in_regions(usable.withColumn("lot", F.rand(0)), regions)
    )
    entries = _count_entries(
        region_sightings.select(*_CELL_KEYS, "dataset_id", "n"),
        *_estimate_partitions_and_hot_keys(region_sightings),
    )
    taxon_totals = (
        usable.groupBy("aphia_id")
        .count()
        .join(taxa.select("aphia_id", "scientific_name"), "aphia_id", "left")
    )
    return entries.join(taxon_totals, "aphia_id").selectExpr(
        "feature_no",
        "aphia_id",
        "scientific_name",
        "n_records",
        "n_datasets",
        "n_cells",
        "n_records / count AS record_share",
    )


def _estimate_partitions_and_hot_keys(
    region_sightings: DataFrame,
) -> tuple[int, list[int]]:
    """Return the partition count and the hashes of the (region, taxon, cell) keys large enough to fill a task.

    Both are estimated from a sample taken on the random ``lot`` column. They affect performance only, not results.
    """
    sample_counts = total(
        region_sightings.filter(F.col("lot") < _SAMPLES_PER_TASK / TASK_RECORDS),
        F.xxhash64(*_CELL_KEYS).alias("cell"),
    )
    sample_size, hot_keys = sample_counts.selectExpr(
        "sum(n)", f"collect_list(if(n > {_SAMPLES_PER_TASK}, cell, NULL))"
    ).first()
    return (
        max(
            math.ceil((sample_size or 0) / _SAMPLES_PER_TASK),
            region_sightings.sparkSession.sparkContext.defaultParallelism,
        ),
        hot_keys,
    )


def _count_entries(
    df: DataFrame, num_partitions: int, hot_keys: list[int]
) -> DataFrame:
    """Compute exact ``n_records``, ``n_datasets`` and ``n_cells`` per region and taxon, by cell and then by dataset.

    Most records differ in cell or dataset, so aggregating before the shuffle would hold a whole input split in memory
    for little gain. Only the records of ``hot_keys`` are pre-aggregated, to avoid skewed partitions.
    """
    key_hash = F.xxhash64(*_CELL_KEYS)
    if hot_keys:
        df = df.filter(~key_hash.isin(hot_keys)).unionByName(
            total(df.filter(key_hash.isin(hot_keys)), *_CELL_KEYS, "dataset_id")
        )
    # Partition by an integer id: rows partitioned by floating-point keys would be shuffled again for grouping.
    partitioned = df.withColumn(
        "task", F.pmod(key_hash, F.lit(num_partitions)).cast("int")
    ).repartitionById(num_partitions, "task")
    is_first_in_cell = (
        F.row_number().over(
            Window.partitionBy("task", *_CELL_KEYS).orderBy("dataset_id")
        )
        == 1
    )
    cell_counts = total(partitioned, "task", *_CELL_KEYS, "dataset_id").withColumn(
        "opens_cell", is_first_in_cell
    )
    dataset_counts = (
        cell_counts.repartition(num_partitions, *_ENTRY_KEYS, "dataset_id")
        .groupBy(*_ENTRY_KEYS, "dataset_id")
        .agg(F.expr("sum(n) AS n"), F.expr("count_if(opens_cell) AS opened"))
    )
    agg_exprs = (
        "sum(n) AS n_records",
        "count(dataset_id) AS n_datasets",
        "sum(opened) AS n_cells",
    )
    return dataset_counts.groupBy(*_ENTRY_KEYS).agg(*map(F.expr, agg_exprs))


def write_checklists(
    records: DataFrame,
    features: DataFrame,
    taxa: DataFrame,
    folder: str,
    multipolygons: bool = False,
) -> DataFrame:
    """Overwrite and return the ``checklists`` table for ``features``, rows of ``feature_no`` and GeoJSON ``feature``.

    Features without a valid polygon are written to ``unreadable_features``, with the reason in ``problem``.
    """
    parsed = materialize(parse_regions(features, multipolygons))
    tables = {
        "checklists": build_region_checklists(
            records, parsed.filter("problem IS NULL"), taxa
        ),
        "unreadable_features": parsed.filter("problem IS NOT NULL").drop("polygons"),
    }
    checklists, invalid_features = write_tables(folder, tables).values()
    if invalid_count := invalid_features.count():
        log.warning(
            "%d features are not regions; see %s/unreadable_features",
            invalid_count,
            folder,
        )
    return checklists
