"""Read and parse the GeoJSON features of the service's coarse all-species density grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.functions.jsontext import lenient_cast_sql
from nichegrid.sources.documents import with_parsed_document

FEATURE_SCHEMA = "properties: struct<n: string>, geometry: struct<coordinates: array<array<array<double>>>>"


def read_feature_collection(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``FeatureCollection`` as one row per feature, with ``feature_no`` and the raw ``feature`` JSON."""
    collection = spark.read.schema("features array<string>").json(
        path, multiLine=True, mode="FAILFAST"
    )
    features = collection.selectExpr("posexplode(features) AS (place, feature)")
    return features.selectExpr("bigint(place) AS feature_no", "feature")


def parse_features(features: DataFrame) -> DataFrame:
    """Extract each feature's outer ``ring`` and count ``n``. Both are null if the feature cannot be parsed."""
    count_sql = lenient_cast_sql("document.properties.n", "bigint")
    return with_parsed_document(features, "feature", FEATURE_SCHEMA).selectExpr(
        "feature_no",
        "get(document.geometry.coordinates, 0) AS ring",
        f"{count_sql} AS n",
    )
