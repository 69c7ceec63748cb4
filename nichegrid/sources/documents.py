"""Read and parse potentially malformed JSON documents from a column or a folder.

Each file is loaded as one row and parsed in full, so the result does not depend on file size. Jobs exchange data in
Parquet; these readers are for external files and for validating published output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.jsontext import parse_json_strict

_FAIL_FAST = {"mode": "FAILFAST"}


def read_json_files(
    spark: SparkSession, folder: str, missing_ok: bool = False
) -> DataFrame:
    """Read the ``.json`` files in a folder as ``file_name`` and ``body``."""
    if missing_ok and not storage.exists(spark, folder):
        return spark.range(0).selectExpr(
            "string(NULL) AS file_name", "string(NULL) AS body"
        )
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name", "string(content) AS body"
    )


def with_parsed_document(df: DataFrame, json_col: str, schema: str) -> DataFrame:
    """Add a ``document`` column: ``json_col`` parsed with ``schema``, or null if it is truncated or invalid."""
    # Exploding a one-element array blocks predicate pushdown, which would re-parse the JSON for downstream filters.
    return df.select(
        "*", F.explode(F.array(parse_json_strict(json_col, schema))).alias("document")
    )


def parse_valid_documents(
    files: DataFrame, schema: str, condition: str = "true"
) -> DataFrame:
    """Return ``file_name`` and the parsed fields of each valid file that satisfies the SQL ``condition``."""
    parsed = with_parsed_document(files, "body", schema).filter("document IS NOT NULL")
    return parsed.select("file_name", "document.*").filter(condition)


def read_document(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a JSON file as a single row, failing if it is malformed."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def read_documents(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read each ``.json`` file in a folder as ``file_name`` and its parsed fields, failing if any is malformed."""
    return read_json_files(spark, folder).select(
        "file_name", F.inline(F.array(F.from_json("body", schema, _FAIL_FAST)))
    )


def explode_cells(documents: DataFrame, cells_col: str, *carry_cols: str) -> DataFrame:
    """Explode an array of ``[lng, lat, n]`` cells into rows of ``pos``, ``lng``, ``lat`` and ``n``."""
    return documents.selectExpr(
        *carry_cols, f"posexplode({cells_col}) AS (place, cell)"
    ).selectExpr(
        *carry_cols,
        "bigint(place) AS pos",
        "get(cell, 0) AS lng",
        "get(cell, 1) AS lat",
        "try_cast(get(cell, 2) AS bigint) AS n",
    )
