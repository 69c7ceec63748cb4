"""Point-in-polygon spatial join for any number of polygons, implemented as one equi-join on square tiles.

Containment uses ray casting: a point is inside a ring if an eastward ray crosses the ring's edges an odd number of
times. Each tile stores only the edges that intersect it. Edges further east are pre-aggregated into the parity of
their crossings with the tile row's southern boundary. Further north in the row, that parity changes only where a chain
of such edges ends, which is at a vertex of an edge stored in the tile. Each point is therefore tested against only a
few edges, regardless of how many its region has, and most points need no edge tests.

Edges are straight lines in longitude and latitude, and do not wrap around the antimeridian.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nichegrid.operators.joins import broadcast_if_small, lookup
from nichegrid.session import materialize

# A point within this many degrees of an edge (inclusive) is treated as on the edge.
EDGE_TOLERANCE = 1e-9

# The tile size is chosen to give roughly this many tiles, or one per edge if there are more edges.
_TARGET_TILES = 50_000
_MIN_TILE_DEGREES = 1e-3

# An edge is assigned to every tile within this many degrees, to cover EDGE_TOLERANCE and rounding error.
_MARGIN = 1e-6

# Tile indices are clamped at this many degrees from the origin, so the outermost tiles are unbounded.
_EXTENT = 360


@dataclass(frozen=True)
class _Tiling:
    size: float

    @property
    def _last(self) -> int:
        return math.ceil(_EXTENT / self.size)

    def index(self, coordinate: str) -> str:
        return f"int(floor(least(greatest(({coordinate}) / {self.size}D, -{self._last}), {self._last})))"

    def start(self, index: str) -> str:
        is_unbounded = f"{index} <= -{self._last} OR {index} > {self._last}"
        return f"(({index}) * if({is_unbounded}, double('Infinity'), {self.size}D))"


def locate_in_regions(
    points: DataFrame, regions: DataFrame, tile_degrees: float | None = None
) -> DataFrame:
    """Return one row per point and containing region, with the region's ``feature_no``.

    ``points`` must have finite ``lng`` and ``lat``. ``regions`` has ``feature_no`` and ``polygons``. A polygon
    contains the points inside its outer ring and outside all of its holes, plus those on the boundary of any ring.
    Rings may be unclosed and use either winding order. The tile size affects only performance. The tile index is
    broadcast if it is small; otherwise Spark splits the skewed tiles.
    """
    edges = materialize(_extract_edges(regions))
    tiling = _Tiling(tile_degrees or _estimate_tile_size(edges))
    tiles = materialize(_build_tile_index(edges, tiling))
    index_size = (
        tiles.selectExpr(
            "sum(aggregate(rings, 0L, (n, ring) -> n + 1 + size(ring.edges)))"
        ).first()[0]
        or 0
    )
    tiled_points = points.withColumns(
        {"_row": F.expr(tiling.index("lat")), "_column": F.expr(tiling.index("lng"))}
    )
    matched = lookup(
        tiled_points,
        broadcast_if_small(tiles, index_size),
        ["_row", "_column"],
        where=f"is_solid OR {_build_point_in_polygon_sql()}",
    )
    return matched.drop("_row", "_column", "is_solid", "rings")


def _extract_edges(regions: DataFrame) -> DataFrame:
    """Explode regions into one row per edge, (``x1``, ``y1``) to (``x2``, ``y2``), with ``polygon`` and ``ring_no``."""
    polygons = regions.selectExpr("feature_no", "explode(polygons) AS rings").distinct()
    rings = (
        polygons.withColumn("polygon", F.monotonically_increasing_id())
        .filter("size(get(rings, 0)) > 0")
        .selectExpr("feature_no", "polygon", "posexplode(rings) AS (ring_no, ring)")
    )
    endpoints_sql = "at[0] AS x1, at[1] AS y1, ring[(i + 1) % size(ring)][0] AS x2, ring[(i + 1) % size(ring)][1] AS y2"
    return rings.selectExpr(
        "feature_no",
        "polygon",
        "ring_no",
        f"inline(transform(ring, (at, i) -> struct({endpoints_sql})))",
    )


def _estimate_tile_size(edges: DataFrame) -> float:
    clamped = edges.withColumns(
        {
            column: F.expr(f"least(greatest({column}, -180), 180)")
            for column in ("x1", "y1", "x2", "y2")
        }
    )
    polygon_stats = clamped.groupBy("polygon").agg(
        F.expr("(max(x1) - min(x1)) * (max(y1) - min(y1)) AS area"),
        F.expr("sum(abs(x2 - x1) + abs(y2 - y1)) AS outline"),
        F.expr("count(*) AS edges"),
    )
    area, perimeter, n_edges = (
        total or 0
        for total in polygon_stats.agg(
            *map(F.sum, ("area", "outline", "edges"))
        ).first()
    )
    n_tiles = max(_TARGET_TILES, n_edges)
    return max(math.sqrt(area / n_tiles), perimeter / n_tiles, _MIN_TILE_DEGREES)


def _build_tile_index(edges: DataFrame, tiling: _Tiling) -> DataFrame:
    """Collect the ``rings`` that intersect or enclose each tile, per region.

    ``is_solid`` marks tiles that lie entirely inside the region.
    """
    ring_row_keys = ["feature_no", "polygon", "ring_no", "_row"]
    east_to_west_window = Window.partitionBy(*ring_row_keys).orderBy(F.desc("touched"))
    tile_crossings = (
        _assign_edges_to_tiles(edges, tiling)
        .groupBy(*ring_row_keys, "touched")
        .agg(
            F.collect_list("edge").alias("edges"),
            F.count_if("crosses").alias("crossings"),
        )
    )
    cumulative = tile_crossings.withColumns(
        {
            "so_far": F.sum("crossings").over(east_to_west_window),
            "next_touched": F.lead("touched").over(east_to_west_window),
        }
    )
    # The tiles between an intersected tile and the next one to its west are all inside the ring or all outside it.
    column_range_sql = (
        "sequence(if(so_far % 2 = 1, next_touched + 1, touched), touched)"
    )
    filled = cumulative.selectExpr("*", f"explode({column_range_sql}) AS _column")
    ring_sql = """struct(polygon, ring_no > 0 AS is_hole, _column < touched OR (so_far - crossings) % 2 = 1 AS is_odd,
                     if(_column = touched, edges, array()) AS edges)"""
    tiles = filled.groupBy("feature_no", "_row", "_column").agg(
        F.expr(f"collect_list({ring_sql}) AS rings")
    )
    return tiles.selectExpr(
        "*",
        "forall(rings, ring -> NOT ring.is_hole AND size(ring.edges) = 0) AS is_solid",
    )


def _assign_edges_to_tiles(edges: DataFrame, tiling: _Tiling) -> DataFrame:
    """Replicate each ``edge`` to every tile it intersects, identified by ``_row`` and the column index ``touched``.

    ``crosses`` is true only on the westernmost tile of a row, and only if the edge crosses the row's southern boundary.
    """

    def tile_range(start: str, end: str) -> tuple[str, str]:
        low = f"least({start}, {end}) - {_MARGIN}D"
        high = f"greatest({start}, {end}) + {_MARGIN}D"
        return tiling.index(low), tiling.index(high)

    def interpolate_x(y: str, horizontal_fraction: int) -> str:
        fraction = f"least(greatest(coalesce(try_divide({y} - y1, y2 - y1), {horizontal_fraction}), 0), 1)"
        return f"x1 * (1 - {fraction}) + x2 * {fraction}"

    edge_rows = edges.selectExpr(
        "*", f"explode(sequence({', '.join(tile_range('y1', 'y2'))})) AS _row"
    )
    south = f"{tiling.start('_row')} - {_MARGIN}D"
    north = f"{tiling.start('_row + 1')} + {_MARGIN}D"
    west, east = tile_range(interpolate_x(south, 0), interpolate_x(north, 1))
    edge_tiles = edge_rows.selectExpr("*", f"{west} AS west").selectExpr(
        "*", f"explode(sequence(west, {east})) AS touched"
    )
    is_east_exprs = (
        f"{tiling.index(f'y{endpoint}')} = _row AND {tiling.index(f'x{endpoint}')} > touched AS is_east{endpoint}"
        for endpoint in "12"
    )
    crosses_sql = f"touched = west AND ({tiling.index('y1')} >= _row) != ({tiling.index('y2')} >= _row) AS crosses"
    return edge_tiles.selectExpr(
        "*", f"struct(x1, y1, x2, y2, {', '.join(is_east_exprs)}) AS edge", crosses_sql
    )


def _build_point_in_polygon_sql() -> str:
    """Build the SQL predicate that tests whether a tile's ``rings`` contain the point (``lng``, ``lat``)."""
    dx, dy = "(e.x2 - e.x1)", "(e.y2 - e.y1)"
    ray_crosses_edge = f"((e.y1 > lat) != (e.y2 > lat) AND lng < e.x1 + try_divide(lat - e.y1, {dy}) * {dx})"
    flips_parity = "((e.is_east1 AND e.y1 <= lat) != (e.is_east2 AND e.y2 <= lat))"
    is_inside = f"aggregate(ring.edges, ring.is_odd, (is_odd, e) -> is_odd != ({ray_crosses_edge} != {flips_parity}))"
    outer_matches, hole_matches = (
        f"filter(rings, ring -> ring.is_hole = {is_hole} AND {is_inside}).polygon"
        for is_hole in (False, True)
    )
    fraction = f"least(greatest(try_divide((lng - e.x1) * {dx} + (lat - e.y1) * {dy}, {dx} * {dx} + {dy} * {dy}), 0), 1)"
    is_on_edge = f"hypot(lng - e.x1 - {fraction} * {dx}, lat - e.y1 - {fraction} * {dy}) <= {EDGE_TOLERANCE}D"
    return f"size(array_except({outer_matches}, {hole_matches})) > 0 OR exists(rings, ring -> exists(ring.edges, e -> {is_on_edge}))"
