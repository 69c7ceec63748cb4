"""Helpers for building small test corpora. All words, insults and credentials in them are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import frame, rows

DOCUMENT_SCHEMA = "doc_id bigint, text string"

_SYLLABLES = "ba co de fi gu ha jo ke li mu na po re si tu va".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in ("", *_SYLLABLES) for c in ("", *_SYLLABLES)
]


def prose(seed: int, words: int = 80) -> str:
    return " ".join(random.Random(seed).choices(_VOCABULARY, k=words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Nulls in either column, blank and very long texts, unusual characters, duplicate rows and an ID with two texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r "),
    (4, "one"),
    (5, "Ünï\u00a0code \U0001f40b e\u0301 İ\x00 \x1c\x85"),
    (6, prose(6, 30_000)),
    (7, "x" * 20_000),
    (8, prose(8)),
    (8, prose(8)),
    (8, prose(9)),
    (None, prose(10)),
    (None, None),
    (-(2**63), prose(11)),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from ``texts``, with sequential IDs starting at 0."""
    return frame(spark, DOCUMENT_SCHEMA, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns to ``df``: the given ``names``, plus a fixed set likely to cause name resolution errors."""
    return df.select(
        "*",
        *(
            F.lit("clash").alias(name)
            for name in (*names, "a.b", "doc", "count", "lot")
        ),
    )


def make_edge_case_documents(
    spark: SparkSession, *conflicting_columns: str
) -> DataFrame:
    return with_conflicting_columns(
        frame(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS), *conflicting_columns
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def write_documents(
    data_dir: Path, docs: Iterable[tuple[int | None, str | None]]
) -> str:
    """Write (doc_id, text) rows to ``documents.parquet`` in ``data_dir`` and return the directory path."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in docs], schema)
    pq.write_table(table, data_dir / "documents.parquet")
    return str(data_dir)


def column(data_dir: str, table_name: str, column_name: str) -> list:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")[column_name].to_pylist()


def run_reference_sql(query: str, data_dir: str, *table_names: str) -> list[tuple]:
    """Run ``query`` in DuckDB against the named Parquet tables in ``data_dir`` and return the rows."""
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.register(
                table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
            )
        return rows(connection.sql(query).to_arrow_table())
