"""Build the catalog: one row per published species with its id, extent and thermal niche."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.numbers import round_finite, round_finite_elements
from nichegrid.operators.field import Field
from nichegrid.operators.joins import broadcast_if_small
from nichegrid.operators.niche import thermal_niche
from nichegrid.operators.ranking import with_row_number
from nichegrid.session import materialize

NICHE_COLUMNS = ("sst_mean", "sst_p10", "sst_p90", "sst_amp")


def published_species(species: DataFrame, footprints: DataFrame) -> DataFrame:
    """Return listed species that have cells, with ``cell_count`` and a ``species_id`` by descending record count."""
    cell_counts = footprints.groupBy("aphia_id").agg(F.expr("count(*) AS cell_count"))
    order_by = [F.desc("records_total"), "list_pos"]
    species_count = species.count()
    numbered = with_row_number(
        species.join(cell_counts, "aphia_id"),
        order_by,
        "species_id",
        at_most=species_count,
    )
    return broadcast_if_small(materialize(numbered), at_most=species_count)


def compute_year_extents(annual_counts: DataFrame, years: range) -> DataFrame:
    """Return each species' first and last recorded year within ``years``, and a string-keyed map of yearly counts."""
    counts_in_range = annual_counts.filter(
        f"year >= {years.start} AND year < {years.stop} AND n > 0"
    )
    return counts_in_range.groupBy("aphia_id").agg(
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr(
            "map_from_entries(sort_array(collect_list(struct(string(year), n)))) AS year_counts"
        ),
    )


def species_catalog(
    published: DataFrame,
    footprints: DataFrame,
    annual_counts: DataFrame,
    monthly_cells: DataFrame,
    field: Field,
    years: range,
) -> DataFrame:
    """Return all attributes of each published species except its cells, with temperatures rounded to one decimal.

    ``sighting_count`` is the total from the species list, not from the footprint. Temperatures are null for a species
    whose cells are all on land.
    """
    species_with_monthly = (
        monthly_cells.select("aphia_id")
        .distinct()
        .selectExpr("aphia_id", "true AS has_monthly")
    )
    joined = (
        published.join(thermal_niche(footprints, field), "aphia_id")
        .join(compute_year_extents(annual_counts, years), "aphia_id", "left")
        .join(species_with_monthly, "aphia_id", "left")
    )
    return joined.select(
        "aphia_id",
        "species_id",
        "scientific_name",
        "display_group",
        "taxonomy",
        F.expr("coalesce(records_total, 0) AS sighting_count"),
        "cell_count",
        "first_year",
        "last_year",
        F.expr("coalesce(has_monthly, false) AS has_monthly"),
        *(round_finite(column).alias(column) for column in NICHE_COLUMNS),
        F.expr("coalesce(year_counts, map()) AS year_counts"),
        round_finite_elements("series_sst").alias("series_sst"),
    )
