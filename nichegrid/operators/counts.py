"""Count sightings by taxon, 0.1-degree cell and date.

Counts are additive, so every roll-up accepts either individual sightings or a stored cube. All use partial
aggregation, so even a heavily skewed taxon or cell contributes only one row per task to the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import between_sql, format_year_month
from nichegrid.functions.numbers import is_finite, snap_to_grid
from nichegrid.operators.joins import filter_by_keys
from nichegrid.settings import TAXONOMY_RANKS, START_YEAR

NOT_DROPPED = "dropped IS NOT TRUE"
HAS_MONTH = between_sql("month", 1, 12)
FOOTPRINT_KEYS = ("aphia_id", "lng", "lat")
CUBE_KEYS = (*FOOTPRINT_KEYS, "year", "month")


def has_position() -> Column:
    return is_finite("lng") & is_finite("lat")


def is_usable() -> Column:
    """Return whether a record can be mapped. Undated records and points on land or out of range count as usable."""
    return F.expr(f"{NOT_DROPPED} AND aphia_id IS NOT NULL") & has_position()


def filter_by_species(df: DataFrame, species: DataFrame) -> DataFrame:
    return filter_by_keys(df, species, "aphia_id")


def sightings(records: DataFrame) -> DataFrame:
    """Return the usable records snapped to their cell centre, each with a count ``n`` of 1."""
    cell_cols = {
        "lng": snap_to_grid("lng"),
        "lat": snap_to_grid("lat"),
        "n": F.expr("1L"),
    }
    return records.filter(is_usable()).withColumns(cell_cols)


def total(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``n`` grouped by ``keys``, treating null as a regular key value."""
    return counts.groupBy(*keys).agg(F.expr("sum(n) AS n"))


def occurrence_cube(counts: DataFrame, *extra_keys: Column | str) -> DataFrame:
    return total(counts, *CUBE_KEYS, *extra_keys)


def merge_cubes(*cubes: DataFrame) -> DataFrame:
    """Merge separately built cubes by summing their counts. ``n_batches`` is the number of cubes with each key."""
    unioned = reduce(
        DataFrame.unionByName, (cube.select(*CUBE_KEYS, "n") for cube in cubes)
    )
    return unioned.groupBy(*CUBE_KEYS).agg(
        F.expr("sum(n) AS n"), F.expr("count(*) AS n_batches")
    )


def footprints(counts: DataFrame) -> DataFrame:
    """Count records per taxon and cell over all time, including old and undated records."""
    return total(counts, *FOOTPRINT_KEYS)


def annual_counts(counts: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """Count records per taxon and year from ``start_year`` onwards, regardless of month."""
    return total(counts.filter(f"year >= {start_year}"), "aphia_id", "year")


def filter_dated_counts(
    counts: DataFrame, start_year: int = START_YEAR, end_year: int | None = None
) -> DataFrame:
    """Keep counts with a valid month in the given year range, and add the year-month column ``ym``."""
    year_filter = (
        f"year >= {start_year}"
        if end_year is None
        else between_sql("year", start_year, end_year)
    )
    return counts.filter(f"{year_filter} AND {HAS_MONTH}").withColumn(
        "ym", format_year_month("year", "month")
    )


def monthly_cells(counts: DataFrame, start_year: int = START_YEAR) -> DataFrame:
    """Count records per taxon, month and cell from ``start_year`` onwards, for the map animation frames."""
    return total(
        filter_dated_counts(counts, start_year), "aphia_id", "ym", "lng", "lat"
    )


def cell_universe(counts: DataFrame) -> DataFrame:
    """Return a single row with the exact number of distinct cells."""
    return counts.selectExpr("count(DISTINCT lng, lat) AS cell_universe")


def count_records_per_taxon(records: DataFrame) -> DataFrame:
    """Count all-time ``records`` per taxon that the source did not reject, even if they lack a position or date."""
    valid_records = records.filter(f"{NOT_DROPPED} AND aphia_id IS NOT NULL")
    return valid_records.groupBy("aphia_id").agg(F.expr("count(*) AS records"))


def join_taxon_register(totals: DataFrame, taxa: DataFrame) -> DataFrame:
    """Left join each taxon's register attributes, with ``in_register`` indicating whether it matched."""
    attribute_cols = (
        "scientific_name",
        "taxon_rank",
        "taxonomic_status",
        "is_marine",
        "is_brackish",
        *TAXONOMY_RANKS,
    )
    joined = totals.join(
        taxa.selectExpr("aphia_id", "true AS in_register", *attribute_cols),
        "aphia_id",
        "left",
    )
    return joined.fillna({"in_register": False})
