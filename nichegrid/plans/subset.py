"""A flattened extract of the listed species' records, much cheaper to reread than the nested dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.operators.counts import is_usable, filter_by_species
from nichegrid.session import run_concurrently
from nichegrid.sources.occurrences import read_records

SUBSET_SCHEMA = (
    "record_id bigint, aphia_id bigint, lng double, lat double, year int, month int"
)

_SOURCE_METADATA_FILE = "_built_from.json"


def extract_subset(
    spark: SparkSession, dump_path: str, species: DataFrame, folder: str
) -> bool:
    """Write the usable records of ``species`` to ``folder``, sorted by species within each file.

    Returns ``False`` without writing if the folder already has a complete subset of the same dump files and species.
    Sorting within partitions avoids a shuffle and still lets readers skip row groups by species.
    """
    records = read_records(spark, dump_path, also_needs=["record_id"])
    dump_files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(dump_path)
    )
    fingerprints = run_concurrently(
        spark,
        lambda: _compute_fingerprint(dump_files, "path, length, modificationTime"),
        lambda: _compute_fingerprint(species, "aphia_id"),
    )
    if storage.read_json(spark, f"{folder}/{_SOURCE_METADATA_FILE}") == fingerprints:
        return False
    subset = filter_by_species(records, species).filter(is_usable())
    with storage.replacing(spark, folder) as staging_folder:
        flat_records = subset.select(
            "record_id", "aphia_id", "lng", "lat", "year", "month"
        )
        flat_records.sortWithinPartitions("aphia_id").write.parquet(staging_folder)
        storage.write_json(
            spark, f"{staging_folder}/{_SOURCE_METADATA_FILE}", fingerprints
        )
    return True


def read_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Read a complete subset as flat records, which the counting operators accept in place of the dump's records."""
    storage.require_path(
        spark, f"{folder}/{_SOURCE_METADATA_FILE}", "a finished subset"
    )
    return (
        spark.read.schema(SUBSET_SCHEMA)
        .parquet(folder)
        .selectExpr("*", "false AS dropped")
    )


def _compute_fingerprint(df: DataFrame, columns: str) -> list[int | None]:
    return list(df.selectExpr("count(*)", f"bit_xor(xxhash64({columns}))").first())
