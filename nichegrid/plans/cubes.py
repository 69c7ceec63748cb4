"""Write aggregate counts of the full dump: incrementally built cubes and dictionary-encoded footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.dates import to_utc_date
from nichegrid.operators import counts
from nichegrid.operators.dictionary import encode_cells, build_shared_dictionary
from nichegrid.session import materialize
from nichegrid.sinks.tables import write_table, write_tables

CUBE_SCHEMA = "aphia_id bigint, lng double, lat double, year int, month int, n bigint"


def write_batch_cubes(records_df: DataFrame, folder: str) -> None:
    """Write one cube partition per UTC load year in ``records_df``, leaving other years in ``folder`` unchanged."""
    cubes_df = counts.occurrence_cube(
        counts.sightings(records_df), F.year(to_utc_date("loaded_at")).alias("batch")
    )
    with storage.replacing_in(records_df.sparkSession, folder) as staging_path:
        cubes_df.write.mode("append").partitionBy("batch").parquet(staging_path)


def merge_batch_cubes(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Merge the cubes in ``folder`` into a single cube at ``output_path``, without rereading the source records."""
    batches_df = spark.read.schema(CUBE_SCHEMA).parquet(
        storage.require_path(spark, folder, "the stored cubes")
    )
    return write_table(counts.merge_cubes(batches_df), output_path)


def write_encoded_footprints(
    footprints_df: DataFrame, folder: str
) -> dict[str, DataFrame]:
    """Write a shared ``dictionary`` of all occupied cells, and the ``footprints`` as taxon, cell id and count."""
    footprints_df = materialize(footprints_df)
    dictionary_df = build_shared_dictionary(footprints_df)
    encoded_df = encode_cells(footprints_df, dictionary_df).select(
        "aphia_id", "cell_id", "n"
    )
    return write_tables(folder, {"dictionary": dictionary_df, "footprints": encoded_df})
