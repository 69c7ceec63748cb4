"""Helpers for comparing Spark results with DuckDB reference results on the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nichegrid.queries.statements import load_statement
from nichegrid.sources.landing import SCHEMAS

_ROUNDING_SQL_PREFIX = "printf('%.1f', "

# These queries compute roots or angles of values that may be near zero, which loses half of a double's precision.
_ILL_CONDITIONED_QUERIES = ("range_shift_trend", "monthly_range_centre")


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each landing table."""
    connection = duckdb.connect()
    for name in (*SCHEMAS, "occurrences", "occurrence_resyncs"):
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def run_reference_sql(name: str, data_dir: str, epsilon: float = 0.0) -> pa.Table:
    """Run the reference SQL statement ``name``, adding ``epsilon`` to each value before rounding to one decimal."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(
            load_statement(name).replace(
                _ROUNDING_SQL_PREFIX, f"{_ROUNDING_SQL_PREFIX}{epsilon:e} + "
            )
        ).to_arrow_table()


def assert_matches_reference(name: str, data_dir: str, actual: pa.Table) -> None:
    """Assert that ``actual`` matches the reference SQL. Values within 1e-9 of a rounding tie may round either way."""
    if _ROUNDING_SQL_PREFIX in load_statement(name):
        assert_same_rows(
            actual,
            run_reference_sql(name, data_dir, -1e-9),
            or_else=run_reference_sql(name, data_dir, 1e-9),
        )
    else:
        assert_same_rows(
            actual,
            run_reference_sql(name, data_dir),
            tolerance=1e-6 if name in _ILL_CONDITIONED_QUERIES else 1e-9,
        )


def assert_same_rows(
    actual: pa.Table,
    expected: pa.Table | list[tuple],
    tolerance: float = 1e-9,
    or_else: pa.Table | None = None,
) -> None:
    """Assert that the schemas and rows match, ignoring row order. Only doubles may differ, within ``tolerance``."""
    if isinstance(expected, list):
        expected = pa.Table.from_pylist(
            [dict(zip(actual.column_names, row, strict=True)) for row in expected],
            actual.schema,
        )
    actual, expected_tables = _sort_for_comparison(actual), [
        _sort_for_comparison(table)
        for table in (expected, or_else)
        if table is not None
    ]
    assert (actual.column_names, actual.schema.types) == (
        expected_tables[0].column_names,
        expected_tables[0].schema.types,
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~np.any(
                [
                    _values_match(actual[name], table[name], tolerance)
                    for table in expected_tables
                ],
                axis=0,
            )
        )
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows: {actual.take(mismatch_indices[:2]).to_pylist()}"
            f" instead of {expected_tables[0].take(mismatch_indices[:2]).to_pylist()}"
        )


def _values_match(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, tolerance: float
) -> np.ndarray:
    if pa.types.is_floating(actual.type):
        is_equal = np.isclose(
            actual.to_numpy(), expected.to_numpy(), rtol=tolerance, atol=tolerance
        )
    else:
        is_equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return is_equal | (actual.is_null().to_numpy() & expected.is_null().to_numpy())


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns first, so that floating-point error cannot change the row order."""
    columns = {
        name: column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for name, column in zip(table.column_names, table.columns)
    }
    sort_keys = {
        name: column
        for name, column in columns.items()
        if not pa.types.is_floating(column.type)
    }
    sort_keys |= {
        name: pc.round(column, 6)
        for name, column in columns.items()
        if name not in sort_keys
    }
    return pa.table(columns).take(
        pc.sort_indices(
            pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
        )
    )


def compute_reference_field(
    data_dir: str,
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the months, latitudes, longitudes and an SST array over those axes, with NaN for missing values."""
    cells = run_reference_sql("build_sst_field", data_dir).sort_by(
        [(key, "ascending") for key in ("ym", "yi", "xi")]
    )
    lats = np.unique(cells["lat"])
    lons = np.unique(cells["lon"])
    return (
        cells["ym"].unique().to_pylist(),
        lats,
        lons,
        cells["sst"].to_numpy().reshape(-1, len(lats), len(lons)),
    )
