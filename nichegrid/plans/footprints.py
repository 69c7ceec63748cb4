"""Aggregate the raw dump into stored count tables for the listed species."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.errors import SchemaError
from nichegrid.operators import counts
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.plans.layout import Layout
from nichegrid.plans.resync import find_pending_deliveries
from nichegrid.plans.species import read_species
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import START_YEAR
from nichegrid.sinks.checkpoints import overwrite_checkpoints
from nichegrid.sinks.snapshot import write_enriched_snapshot
from nichegrid.sinks.tables import write_table, write_tables
from nichegrid.sources.occurrences import read_records
from nichegrid.sources.snapshot import TABLE_SCHEMAS, Snapshot, read_snapshot

_SCHEMAS = {
    **TABLE_SCHEMAS,
    "monthly_cells": "aphia_id bigint, ym string, lng double, lat double, n bigint",
}

# Schemas of the per-dataset counts, and of the log of deliveries applied to them since the dump.
_DATASET_CUBE_SCHEMA = "aphia_id bigint, lng double, lat double, year int, month int, dataset_id bigint, n bigint"
_DELIVERY_SCHEMA = "dataset_id bigint, loaded_at timestamp"


@dataclass(frozen=True)
class CountTables:
    footprints: DataFrame
    annual_counts: DataFrame
    monthly_cells: DataFrame

    @classmethod
    def of(cls, cube: DataFrame, start_year: int) -> CountTables:
        """Roll up a stored cube into the three count tables."""
        annual = counts.annual_counts(cube, start_year)
        monthly = counts.monthly_cells(cube, start_year)
        return cls(counts.footprints(cube), annual, monthly)


def build_species_counts(
    records: DataFrame, species: DataFrame, start_year: int = START_YEAR
) -> CountTables:
    """Build the three count tables for the listed species in a single pass over the records."""
    return CountTables.of(
        materialize(_build_species_cube(records, species)), start_year
    )


def build_footprints(
    spark: SparkSession,
    dump_path: str,
    species_path: str,
    folder: str,
    start_year: int = START_YEAR,
) -> CountTables:
    """Aggregate the dump for the stored species list and overwrite the three count tables in ``folder``."""
    species = read_species(spark, species_path)
    return CountTables(
        **write_tables(
            folder,
            vars(
                build_species_counts(
                    read_records(spark, dump_path), species, start_year
                )
            ),
        )
    )


def read_counts(spark: SparkSession, folder: str) -> CountTables:
    """Read the three stored count tables, ensuring that they all come from the same run."""
    storage.recover_pending_swaps(spark, folder)
    storage.require_path(spark, folder, "the count tables")
    return CountTables(
        *(
            spark.read.schema(schema).parquet(f"{folder}/{name}")
            for name, schema in _SCHEMAS.items()
        )
    )


def enrich_snapshot(
    spark: SparkSession,
    snapshot_folder: str,
    count_tables: CountTables,
    output_path: str | None = None,
) -> None:
    """Merge footprints and annual counts into the snapshot, in place unless an ``output_path`` is given."""
    snapshot = read_snapshot(spark, snapshot_folder)
    annual = count_tables.annual_counts.filter(f"year >= {snapshot.start_year}")
    write_enriched_snapshot(
        output_path or snapshot_folder, snapshot, count_tables.footprints, annual
    )


def refresh_footprints(spark: SparkSession, dump_path: str, folder: str) -> None:
    """Atomically rebuild the count tables, enriched snapshot and checkpoints for the snapshot in ``folder``.

    Per-dataset counts are stored too, so that ``apply_deliveries`` does not need the dump.
    """
    with storage.replacing_in(spark, folder) as staging_dir:
        snapshot, records = run_concurrently(
            spark,
            lambda: read_snapshot(spark, Layout(folder).snapshot),
            lambda: read_records(spark, dump_path),
        )
        staging = Layout(staging_dir)
        dataset_cube = write_table(
            _build_species_cube(records, snapshot.species, "dataset_id"),
            f"{staging.counts}/shares",
        )
        _write_counts(
            staging, snapshot, vars(CountTables.of(dataset_cube, snapshot.start_year))
        )


def apply_deliveries(deliveries: DataFrame, folder: str) -> bool:
    """Replace each dataset's counts, as stored in ``folder`` by ``refresh_footprints``, with its latest delivery.

    Only the delivered records are aggregated, and the delta is applied to the tables. They are committed together with
    the log of applied deliveries, so none is applied twice. Returns False without writing if no delivery is new.
    """
    spark = deliveries.sparkSession
    layout = Layout(folder)
    dataset_cube_path = storage.require_path(
        spark, f"{layout.counts}/shares", "each dataset's share of the counts"
    )
    dataset_cube, applied = spark.read.schema(_DATASET_CUBE_SCHEMA).parquet(
        dataset_cube_path
    ), deliveries.limit(0)
    if storage.exists(spark, f"{layout.counts}/deliveries"):
        applied = spark.read.schema(_DELIVERY_SCHEMA).parquet(
            f"{layout.counts}/deliveries"
        )
    pending, snapshot, all_have_dataset_id = run_concurrently(
        spark,
        lambda: materialize_with_broadcast_hint(
            find_pending_deliveries(deliveries, applied)
        ),
        lambda: read_snapshot(spark, layout.snapshot),
        dataset_cube.filter("dataset_id IS NULL").isEmpty,
    )
    if pending.isEmpty():
        return False
    if not all_have_dataset_id:
        raise SchemaError(
            f"the counts in {layout.counts} include records without a dataset_id, which none can replace"
        )

    delivered_cube = materialize(
        _build_species_cube(
            lookup(deliveries, pending, pending.columns), snapshot.species, "dataset_id"
        )
    )
    retractions = lookup(dataset_cube, pending, ["dataset_id"], "left_semi").withColumn(
        "n", -dataset_cube["n"]
    )
    delta = CountTables.of(delivered_cube.unionByName(retractions), snapshot.start_year)
    tables = {
        name: counts.total(
            existing.unionByName(vars(delta)[name]), *existing.drop("n").columns
        ).filter("n != 0")
        for name, existing in vars(read_counts(spark, layout.counts)).items()
    }
    tables["shares"] = lookup(
        dataset_cube, pending, ["dataset_id"], "left_anti"
    ).unionByName(delivered_cube)
    tables["deliveries"] = applied.select(pending.columns).union(pending)
    with storage.replacing_in(spark, folder) as staging_dir:
        _write_counts(Layout(staging_dir), snapshot, tables)
    return True


def _build_species_cube(
    records: DataFrame, species: DataFrame, *extra_keys: str
) -> DataFrame:
    return counts.occurrence_cube(
        counts.sightings(counts.filter_by_species(records, species)), *extra_keys
    )


def _write_counts(
    layout: Layout, snapshot: Snapshot, tables: Mapping[str, DataFrame]
) -> None:
    """Write the tables to the counts folder, then derive the enriched snapshot and the checkpoints from them."""
    written = write_tables(layout.counts, tables)
    run_concurrently(
        snapshot.species.sparkSession,
        lambda: write_enriched_snapshot(
            layout.snapshot, snapshot, written["footprints"], written["annual_counts"]
        ),
        lambda: overwrite_checkpoints(
            layout.checkpoints,
            written["monthly_cells"],
            snapshot.species,
            snapshot.start_year,
        ),
    )
