"""Read the raw occurrence dump, a nested Parquet dataset from which only a few leaf fields are needed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StructType

from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.functions.numbers import try_cast_int

DATE_PARTS = ("year", "month", "day")

# Fields required to count sightings. Jobs that also use provenance columns request them explicitly.
CORE_FIELDS = (
    "dropped",
    "interpreted.aphiaid",
    "interpreted.decimalLongitude",
    "interpreted.decimalLatitude",
    "interpreted.year",
    "interpreted.month",
)
PROVENANCE_FIELDS = ("record_id", "dataset_id", "loaded_at")


def read_raw_dump(
    spark: SparkSession, path: str, also_needs: Sequence[str] = ()
) -> DataFrame:
    """Read the dump with all stored columns, validating that it has files and contains the required fields."""
    try:
        dump = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(
                f"no Parquet files of the occurrence dump at {path}"
            ) from error
        raise
    available_fields = set(dump.columns)
    for column in dump.schema:
        if isinstance(column.dataType, StructType):
            available_fields.update(
                f"{column.name}.{leaf}" for leaf in column.dataType.names
            )
    missing_fields = [
        name for name in (*CORE_FIELDS, *also_needs) if name not in available_fields
    ]
    if missing_fields:
        raise SchemaError(
            f"the occurrence dump at {path} lacks {', '.join(missing_fields)}"
        )
    return dump


def resolve_dump_schema(
    spark: SparkSession, path: str, also_needs: Sequence[str] = ()
) -> str:
    """Return the read schema for the dump. Date parts are strings unless the dump stores them as numbers."""
    struct = read_raw_dump(spark, path, also_needs).schema["interpreted"].dataType
    numeric = {
        leaf.name: leaf.dataType.simpleString()
        for leaf in struct
        if isinstance(leaf.dataType, NumericType)
    }
    date_fields = ", ".join(
        f"{part}: {numeric.get(part, 'string')}" for part in DATE_PARTS
    )
    return f"""record_id bigint, dataset_id bigint, loaded_at timestamp, dropped boolean,
        interpreted struct<aphiaid: bigint, decimalLongitude: double, decimalLatitude: double, {date_fields}>"""


def flatten_dump(
    dump: DataFrame, carry: Sequence[str] = PROVENANCE_FIELDS
) -> DataFrame:
    """Flatten the dump to ``carry``, ``dropped``, ``aphia_id``, raw ``lng`` and ``lat``, and integer date parts."""
    date_cols = [
        try_cast_int(
            f"interpreted.{leaf.name}",
            from_text=not isinstance(leaf.dataType, NumericType),
        ).alias(leaf.name)
        for leaf in dump.schema["interpreted"].dataType
        if leaf.name in DATE_PARTS
    ]
    rename_map = {
        "aphiaid": "aphia_id",
        "decimalLongitude": "lng",
        "decimalLatitude": "lat",
    }
    flattened = dump.select(
        *carry, "dropped", *(f"interpreted.{leaf}" for leaf in rename_map), *date_cols
    )
    return flattened.withColumnsRenamed(rename_map)


def read_records(
    spark: SparkSession, path: str, also_needs: Sequence[str] = ()
) -> DataFrame:
    """Read the dump at ``path`` as flattened records."""
    return flatten_dump(
        spark.read.schema(resolve_dump_schema(spark, path, also_needs)).parquet(path)
    )
