"""Data quality checks on the occurrence dump, and metrics for how its issues affect the published counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.geo import is_valid_coordinate, to_whole_degrees
from nichegrid.operators.counts import (
    FOOTPRINT_KEYS,
    HAS_MONTH,
    NOT_DROPPED,
    has_position,
    is_usable,
    filter_by_species,
    total,
)
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.operators.ranking import top_k_per_group
from nichegrid.session import materialize
from nichegrid.settings import START_YEAR
from nichegrid.sources.occurrences import flatten_dump


def verdict(start_year: int, end_year: int) -> Column:
    """Return the first validation failure for a flattened record, or 'ok' if it passes every check."""
    return (
        F.when(F.col("dropped"), "dropped")
        .when(F.expr("aphia_id IS NULL"), "no_taxon")
        .when(~has_position().eqNullSafe(True), "no_position")
        .when(~is_valid_coordinate(), "out_of_range")
        .otherwise(F.expr(f"""CASE WHEN lng = 0 AND lat = 0 THEN 'zero_point'
                            WHEN year IS NULL THEN 'no_year'
                            WHEN year > {end_year} THEN 'future_year'
                            WHEN year < {start_year} THEN 'before_start'
                            WHEN {HAS_MONTH} THEN 'ok'
                            ELSE 'no_month' END"""))
    )


def with_validation_verdicts(
    dump: DataFrame, start_year: int, end_year: int
) -> DataFrame:
    """Add ``verdict`` and ``quarantined`` columns to the nested dump, leaving its existing columns unchanged.

    Rows that cannot be mapped ('dropped', 'no_taxon' and 'no_position') are quarantined. Computing that flag does not
    require parsing dates.
    """
    records = flatten_dump(
        dump.selectExpr("*", "struct(*) AS as_stored"), carry=["as_stored"]
    )
    validated = records.select(
        "as_stored.*",
        verdict(start_year, end_year).alias("verdict"),
        is_usable().alias("_usable"),
    )
    return validated.withColumn("quarantined", F.expr("_usable IS NOT TRUE")).drop(
        "_usable"
    )


def reconcile_checklist(
    records: DataFrame, species: DataFrame, start_year: int = START_YEAR
) -> DataFrame:
    """Count each listed species' records remaining after each filter stage, from the dump to the monthly frames."""
    stage_filters = {
        "in_dump": "true",
        "not_dropped": NOT_DROPPED,
        "in_footprint": "usable",
        "in_annual": f"usable AND year >= {start_year}",
        "in_monthly": f"usable AND year >= {start_year} AND {HAS_MONTH}",
    }
    species_records = filter_by_species(records, species).withColumn(
        "usable", is_usable()
    )
    funnel = species_records.groupBy("aphia_id").agg(
        *(
            F.expr(f"count_if({predicate}) AS {name}")
            for name, predicate in stage_filters.items()
        )
    )
    expected_counts = species.selectExpr("aphia_id", "records_total AS claimed")
    reconciled = expected_counts.join(funnel, "aphia_id", "left").fillna(
        0, list(stage_filters)
    )
    return reconciled.selectExpr(
        "*", "try_divide(in_footprint, claimed) AS mapped_share"
    )


def _with_degree_square(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"square_lng": to_whole_degrees("lng"), "square_lat": to_whole_degrees("lat")}
    )


def compute_cell_cap_loss(footprints: DataFrame, cap: int = 1500) -> DataFrame:
    """Count the cells, records and one-degree squares each taxon loses if only its ``cap`` densest cells are published."""
    footprints = materialize(footprints)
    taxon_stats = footprints.groupBy("aphia_id").agg(
        F.expr("count(*) AS n_cells"), F.expr("min(n) AS sparsest")
    )
    over_cap_footprints = lookup(
        _with_degree_square(footprints),
        materialize_with_broadcast_hint(taxon_stats.filter(f"n_cells > {cap}")),
        ["aphia_id"],
        "left_semi",
    )
    top_cells = top_k_per_group(
        over_cap_footprints, ["aphia_id"], [F.desc("n"), "lng", "lat"], cap
    ).withColumnRenamed("n", "kept_n")
    squares = (
        over_cap_footprints.unionByName(top_cells, allowMissingColumns=True)
        .groupBy("aphia_id", "square_lng", "square_lat")
        .agg(
            F.expr("sum(coalesce(n, -kept_n)) AS records"),
            F.expr("min(kept_n) AS cutoff_n"),
        )
    )
    losses = squares.groupBy("aphia_id").agg(
        F.expr("sum(records) AS records"),
        F.expr("min(cutoff_n) AS cutoff_n"),
        F.expr("count_if(cutoff_n IS NULL) AS squares"),
    )
    return taxon_stats.join(losses, "aphia_id", "left").selectExpr(
        "aphia_id",
        "n_cells",
        f"greatest(n_cells - {cap}, 0) AS cells_lost",
        "coalesce(records, 0) AS records_lost",
        "coalesce(cutoff_n, sparsest) AS cutoff_n",
        "coalesce(squares, 0) AS squares_lost",
    )


def effort_bias(sightings: DataFrame) -> DataFrame:
    """Measure how concentrated each taxon's records are by dataset, one-degree square and cell.

    Each of the three grouping sets is reduced to a histogram of its counts. N records produce at most sqrt(2N)
    distinct counts, so the per-taxon sort stays small regardless of the number of cells.
    """
    grouping_sets = [["dataset_id"], ["square_lng", "square_lat"], ["lng", "lat"]]
    group_cols = [column for keys in grouping_sets for column in keys]
    counts = (
        _with_degree_square(sightings)
        .groupingSets(
            [["aphia_id", *keys] for keys in grouping_sets], "aphia_id", *group_cols
        )
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("grouping(dataset_id) = 0 AS by_dataset"),
            F.expr("grouping(lng) = 0 AS by_cell"),
        )
    )
    # Pack each square's coordinates into one bigint that sorts by longitude, then latitude.
    histogram = counts.groupBy("aphia_id", "by_dataset", "by_cell", "n").agg(
        F.expr("count(*) AS members"),
        F.expr(
            f"min(coalesce(dataset_id, shiftleft(bigint(square_lng), 32) + square_lat + {2**31})) AS member"
        ),
    )
    partition_clause = "PARTITION BY aphia_id, by_dataset, by_cell"
    ranked = histogram.selectExpr(
        "*",
        f"sum(n * members) OVER ({partition_clause}) AS total",
        f"sum(n * members) OVER ({partition_clause} ORDER BY n DESC) - n * members AS denser",
    )
    is_top_square = "denser = 0 AND NOT by_dataset AND NOT by_cell"
    return ranked.groupBy("aphia_id").agg(
        F.expr("max(total) AS n_records"),
        F.expr("sum(members) FILTER (WHERE by_dataset) AS n_datasets"),
        F.expr(
            "max(member) FILTER (WHERE by_dataset AND denser = 0) AS top_dataset_id"
        ),
        F.expr("max(n / total) FILTER (WHERE by_dataset) AS top_dataset_share"),
        F.expr(
            f"int(max(shiftright(member, 32)) FILTER (WHERE {is_top_square})) AS square_lng"
        ),
        F.expr(
            f"int(max(pmod(member, {2**32}) - {2**31}) FILTER (WHERE {is_top_square})) AS square_lat"
        ),
        F.expr(f"max(n / total) FILTER (WHERE {is_top_square}) AS top_square_share"),
        F.expr(
            """sum(least(members, greatest(ceil((total / 2 - denser) / n), 0))) FILTER (WHERE by_cell)
                  AS cells_for_half"""
        ),
    )


def find_cross_dataset_duplicates(records: DataFrame) -> DataFrame:
    """Find sightings (same taxon, exact coordinates and date) that appear in more than one dataset."""
    sighting_keys = ("aphia_id", "lng", "lat", "year", "month", "day")
    dated_records = records.filter(is_usable()).filter(
        "year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL"
    )
    sighting_counts = dated_records.groupBy(*sighting_keys).agg(
        F.expr("min(record_id) AS first_record_id"),
        F.expr("count(DISTINCT dataset_id) AS n_datasets"),
        F.expr("count(*) AS n_rows"),
    )
    return sighting_counts.filter("n_datasets >= 2").select(
        "first_record_id", *sighting_keys, "n_datasets", "n_rows"
    )


def compute_dataset_contributions(sightings: DataFrame) -> DataFrame:
    """Count each dataset's records, taxa and footprint cells, plus the taxa and cells exclusive to that dataset."""
    cells = materialize(total(sightings, "dataset_id", *FOOTPRINT_KEYS))

    def count_exclusive(output_col: str, *keys: str) -> DataFrame:
        dataset_id_ranges = cells.groupBy(*keys).agg(
            F.expr("min(dataset_id) AS dataset_id"), F.expr("max(dataset_id) AS last")
        )
        return (
            dataset_id_ranges.filter("dataset_id = last")
            .groupBy("dataset_id")
            .agg(F.expr(f"count(*) AS {output_col}"))
        )

    dataset_totals = cells.groupBy("dataset_id").agg(
        F.expr("sum(n) AS n_records"),
        F.expr("count(DISTINCT aphia_id) AS n_taxa"),
        F.expr("count(*) AS n_cells"),
    )
    exclusive_taxa = count_exclusive("sole_taxa", "aphia_id")
    exclusive_cells = count_exclusive("sole_cells", *FOOTPRINT_KEYS)
    return (
        dataset_totals.join(exclusive_taxa, "dataset_id", "left")
        .join(exclusive_cells, "dataset_id", "left")
        .fillna(0)
    )
