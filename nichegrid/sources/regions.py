"""Parse user-supplied regions, such as national waters or protected areas, from GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.sources.documents import with_parsed_document

_POLYGON_SCHEMA = "array<array<array<double>>>"
_IS_VALID_POSITION = " AND ".join(
    f"abs(get(position, {axis})) < double('Infinity')" for axis in (0, 1)
)


def parse_regions(features: DataFrame, multipolygons: bool = False) -> DataFrame:
    """Parse each ``feature`` into ``feature_no``, ``polygons`` and ``problem`` (the validation error, if any).

    Each polygon is an outer ring followed by its holes. A feature must be complete, valid JSON with a Polygon geometry,
    or a MultiPolygon if ``multipolygons`` is set. Feature properties are ignored.
    """

    def with_coordinates(
        df: DataFrame, geom_type: str, coords_schema: str
    ) -> DataFrame:
        parsed = with_parsed_document(
            df,
            "feature",
            f"geometry: struct<type: string, coordinates: {coords_schema}>",
        )
        coordinates = F.expr(
            f"if(document.geometry.type = '{geom_type}', document.geometry.coordinates, NULL)"
        )
        return parsed.withColumn(geom_type, coordinates).drop("document")

    parsed = with_coordinates(
        features.select("feature_no", "feature").distinct(), "Polygon", _POLYGON_SCHEMA
    )
    if multipolygons:
        parsed = with_coordinates(parsed, "MultiPolygon", f"array<{_POLYGON_SCHEMA}>")
    polygons_sql = f"if(Polygon IS NULL, {'MultiPolygon' if multipolygons else 'NULL'}, array(Polygon)) AS polygons"
    error_sql = f"""CASE WHEN polygons IS NULL THEN 'no readable polygon'
        WHEN exists(polygons, rings -> size(get(rings, 0)) > 0) IS NOT TRUE THEN 'no outer ring'
        WHEN forall(flatten(flatten(polygons)), position -> {_IS_VALID_POSITION}) IS NOT TRUE THEN 'a bad position' END"""
    return parsed.selectExpr("feature_no", polygons_sql).withColumn(
        "problem", F.expr(error_sql)
    )
