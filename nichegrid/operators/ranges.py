"""Spatial operators on footprints: extent, movement, turnover, diversity, zoom levels, patches and thinning."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import between_sql
from nichegrid.functions.geo import (
    cell_area_km2,
    great_circle_km,
    is_valid_coordinate,
    to_tenth_degrees,
)
from nichegrid.operators.chunks import (
    map_groups,
    find_neighbour_pairs,
    assign_chunks_with_halo,
)
from nichegrid.operators.components import label_regions
from nichegrid.session import materialize

# Four of the 8-connected neighbour offsets. Adjacency is symmetric, so their opposites are implied.
NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

CHUNK_SIZE = 256

_DROPPED, _UNDECIDED, _KEPT = 0, 1, 2


def _with_lattice_coordinates(cells: DataFrame) -> DataFrame:
    return cells.withColumns(
        {"x": to_tenth_degrees("lng"), "y": to_tenth_degrees("lat")}
    )


def compute_range_extent(footprints: DataFrame) -> DataFrame:
    """Compute each taxon's bounding box, occupied area and minimal longitude span, which may cross the antimeridian."""
    # Pre-aggregate by longitude so the window processes at most 3601 rows per taxon.
    meridians = (
        footprints.filter(is_valid_coordinate())
        .groupBy("aphia_id", to_tenth_degrees("lng").alias("x"))
        .agg(
            F.expr("count(*) AS cells"),
            F.expr("min(lat) AS south"),
            F.expr("max(lat) AS north"),
            F.sum(cell_area_km2("lat")).alias("area"),
        )
    )
    gaps = meridians.selectExpr(
        "*", "x - lag(x) OVER (PARTITION BY aphia_id ORDER BY x) AS gap"
    )
    return gaps.groupBy("aphia_id").agg(
        F.expr("sum(cells) AS n_cells"),
        F.expr("min(x) / 10 AS west"),
        F.expr("max(x) / 10 AS east"),
        F.expr("min(south) AS south"),
        F.expr("max(north) AS north"),
        F.expr("least(max(x) - min(x), 3600 - max(gap)) / 10 AS lng_span"),
        F.expr("sum(area) AS area_km2"),
    )


def monthly_range_centre(monthly_counts: DataFrame) -> DataFrame:
    """Compute the count-weighted spherical centroid per species and month, and its distance from the previous one."""
    unit_vector = {
        "x": "cos(radians(lat)) * cos(radians(lng))",
        "y": "cos(radians(lat)) * sin(radians(lng))",
        "z": "sin(radians(lat))",
    }
    mean_vectors = (
        monthly_counts.filter(is_valid_coordinate())
        .groupBy("aphia_id", "ym")
        .agg(
            F.expr("sum(n) AS n_records"),
            *(
                F.expr(f"sum(n * {component}) / sum(n) AS {axis}")
                for axis, component in unit_vector.items()
            ),
        )
    )
    centroids = mean_vectors.selectExpr(
        "*", "if(sqrt(x * x + y * y + z * z) < 1e-9, NULL, struct(x, y, z)) AS centre"
    )
    month_window = "OVER (PARTITION BY aphia_id ORDER BY length(ym), ym)"
    return centroids.selectExpr(
        "*",
        f"lag(ym) {month_window} AS previous_ym",
        f"lag(centre) {month_window} AS previous",
    ).select(
        "aphia_id",
        "ym",
        "n_records",
        F.expr("degrees(atan2(centre.y, centre.x)) AS centre_lng"),
        F.expr("degrees(atan2(centre.z, hypot(centre.x, centre.y))) AS centre_lat"),
        "previous_ym",
        great_circle_km("centre", "previous").alias("shift_km"),
    )


def range_turnover(counts: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count the cells each taxon kept, gained and lost year over year."""
    period_counts = counts.filter(between_sql("year", first_year - 1, last_year))
    comparison_years_sql = f"explode(sequence(greatest(year, {first_year}), least(year + 1, {last_year}))) AS compared"
    cells = (
        period_counts.selectExpr("*", comparison_years_sql)
        .groupBy("aphia_id", "compared", "lng", "lat")
        .agg(
            F.expr("bool_or(year = compared) AS now"),
            F.expr("bool_or(year < compared) AS before"),
        )
    )
    changes = cells.groupBy("aphia_id", F.col("compared").alias("year")).agg(
        F.expr("count_if(now AND before) AS kept"),
        F.expr("count_if(NOT before) AS gained"),
        F.expr("count_if(NOT now) AS lost"),
    )
    return changes.selectExpr(
        "*", "(gained + lost) / (kept + gained + lost) AS turnover"
    )


def compute_cell_diversity(footprints: DataFrame) -> DataFrame:
    """Compute each cell's record count, taxon count, Shannon diversity and most recorded taxon."""
    cells = footprints.groupBy("lng", "lat").agg(
        F.expr("sum(n) AS n_records"),
        F.expr("count(*) AS n_taxa"),
        F.expr(
            "least(greatest(ln(sum(n)) - sum(n * ln(n)) / sum(n), 0), ln(count(*))) AS shannon"
        ),
        F.expr("min(struct(-n AS lead, aphia_id)) AS top"),
    )
    return cells.selectExpr(
        "* EXCEPT (top)", "top.aphia_id AS top_aphia_id", "-top.lead AS top_records"
    )


def footprint_pyramid(footprints: DataFrame, levels: int = 7) -> DataFrame:
    """Aggregate footprints into blocks of 2, 4, 8, ... cells per side, indexed from the map's south-west corner."""
    cells = _with_lattice_coordinates(footprints).selectExpr(
        "*", f"explode(sequence(1, {levels})) AS zoom_out"
    )
    return cells.groupBy(
        "aphia_id",
        "zoom_out",
        F.expr("try_cast(shiftright(x + 1800, zoom_out) AS int) AS block_x"),
        F.expr("try_cast(shiftright(y + 900, zoom_out) AS int) AS block_y"),
    ).agg(F.expr("count(*) AS n_cells"), F.expr("sum(n) AS n"))


def find_range_patches(
    footprints: DataFrame, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Find each taxon's patches (8-connected components of cells), identified by their minimum (lng, lat) cell.

    Patches do not wrap around the antimeridian.
    """
    cells = label_regions(
        _with_lattice_coordinates(footprints),
        ["aphia_id"],
        {"x": None, "y": None},
        NEIGHBOUR_OFFSETS,
        chunk_size,
    )
    patches = cells.groupBy("aphia_id", "region").agg(
        F.expr("min(struct(lng, lat)) AS corner"),
        F.expr("count(*) AS n_cells"),
        F.expr("sum(n) AS n_records"),
        F.expr("max(lng) AS east"),
        F.expr("min(lat) AS south"),
        F.expr("max(lat) AS north"),
    )
    return patches.select(
        "aphia_id", "corner.*", "n_cells", "n_records", "east", "south", "north"
    )


def thin_footprints(
    footprints: DataFrame, chunk_size: int = CHUNK_SIZE, halo: int = 16
) -> DataFrame:
    """Greedily thin each species' cells in descending count order, keeping those not adjacent to an already kept cell.

    A cell's status can depend on a chain of increasingly dense neighbours. Each chunk resolves the chains that end
    within its halo. Longer chains are rare and are reprocessed with the results so far until no cell is undecided.
    """
    columns = ["aphia_id", "lng", "lat", "n"]

    def thin_chunks(table: pa.Table, chunk_ids: np.ndarray) -> pa.Table:
        positions = [table[axis].to_numpy() for axis in ("x_at", "y_at")]
        on_boundary = np.isin(positions, (0, chunk_size + 2 * halo - 1)).any(axis=0)
        statuses = _resolve_greedy_thinning(
            table["fate"].to_numpy(),
            on_boundary,
            *find_neighbour_pairs(chunk_ids, positions, NEIGHBOUR_OFFSETS),
        )
        output_mask = (
            table["home"].to_numpy()
            & (table["fate"].to_numpy() == _UNDECIDED)
            & (statuses != _DROPPED)
        )
        return (
            table.select(columns)
            .append_column("fate", pa.array(statuses, pa.int32()))
            .filter(output_mask)
        )

    cells = footprints.selectExpr(*columns, f"{_UNDECIDED} AS fate")
    kept_dfs = []
    while True:
        chunked_cells = assign_chunks_with_halo(
            _with_lattice_coordinates(cells), {"x": None, "y": None}, chunk_size, halo
        ).drop("x", "y", "copied")
        chunk_keys = ["aphia_id", "x_chunk", "y_chunk"]
        densest_first = [F.desc("n"), "lng", "lat"]
        cells = materialize(
            map_groups(
                chunked_cells, chunk_keys, thin_chunks, cells.schema, densest_first
            )
        )
        kept_dfs.append(cells.filter(f"fate = {_KEPT}"))
        if cells.filter(f"fate = {_UNDECIDED}").isEmpty():
            return reduce(DataFrame.unionByName, kept_dfs).drop("fate")


def _resolve_greedy_thinning(
    prior_statuses: np.ndarray,
    on_boundary: np.ndarray,
    src: np.ndarray,
    dst: np.ndarray,
) -> np.ndarray:
    """Return the thinning status of cells sorted in priority order. ``src`` and ``dst`` index pairs of adjacent cells.

    A cell is dropped if an earlier neighbour is kept, and is at best undecided if an earlier neighbour is undecided.
    Dropped neighbours have no effect. A boundary cell may have neighbours outside the chunk, so it cannot be newly
    marked as kept.
    """
    initial = np.where(on_boundary, prior_statuses, _KEPT)
    initial[src[prior_statuses[dst] == _KEPT]] = initial[
        dst[prior_statuses[src] == _KEPT]
    ] = _DROPPED
    earlier = np.minimum(src, dst)
    later = np.maximum(src, dst)
    pair_order = np.argsort(later)
    statuses = initial.tolist()
    for neighbour, cell in zip(
        earlier[pair_order].tolist(), later[pair_order].tolist()
    ):
        statuses[cell] = min(statuses[cell], _KEPT - statuses[neighbour])
    return np.array(statuses)
