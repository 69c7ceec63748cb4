"""Read-only validation of releases, using only the published files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import SchemaError
from nichegrid.session import run_concurrently, materialize
from nichegrid.sinks.files import list_files
from nichegrid.sources.documents import (
    read_json_files,
    explode_cells,
    parse_valid_documents,
    with_parsed_document,
)
from nichegrid.sources.published import (
    CATALOG_SCHEMA,
    FOOTPRINT_SCHEMA,
    MONTHLY_SCHEMA,
    decode_frames,
)

_INDEX_FILE = "index.json"
_VIOLATION_COLUMNS = ("outside_cells", "excess_years")


def read_whole_catalog(spark: SparkSession, path: str) -> DataFrame:
    """The entries of a ``species.json``, each with the document's ``years``. Any flaw in the document is an error."""
    raw_file = spark.read.format("binaryFile").load(
        storage.require_path(spark, path, "the catalog")
    )
    parsed = with_parsed_document(
        raw_file.selectExpr("string(content) AS body"), "body", CATALOG_SCHEMA
    )
    catalog = materialize(
        parsed.filter("document.species IS NOT NULL").select(
            "document.years", "document.species"
        )
    )
    if catalog.count() != 1:
        raise SchemaError(
            f"the catalog at {path} is unreadable: it is not one whole JSON document with species"
        )
    return catalog.selectExpr("years", "inline(species)")


def diff_catalogs(spark: SparkSession, old_path: str, new_path: str) -> DataFrame:
    """Compare two catalogs and label each species as 'entered', 'left', 'moved' (its id changed) or 'same'.

    Clients cache files that are named by id. ``cached_aphia_id`` is the species whose data a client would show under
    the new id until its cache expires.
    """
    old, new = run_concurrently(
        spark,
        *(partial(read_whole_catalog, spark, path) for path in (old_path, new_path)),
    )

    def prefix_columns(entries: DataFrame, prefix: str) -> DataFrame:
        aliases = (
            f"{column} AS {prefix}_{column}"
            for column in ("id", "scientific_name", "cell_count")
        )
        return entries.selectExpr("aphia_id", *aliases)

    cached_ids = old.selectExpr("id AS new_id", "aphia_id AS cached_aphia_id")
    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), "aphia_id", "full")
        .join(cached_ids, "new_id", "left")
        .selectExpr(
            "aphia_id",
            "if(new_id IS NULL, old_scientific_name, new_scientific_name) AS scientific_name",
            """CASE WHEN old_id IS NULL THEN 'entered' WHEN new_id IS NULL THEN 'left'
                WHEN old_id != new_id THEN 'moved' ELSE 'same' END AS status""",
            "old_id",
            "new_id",
            "old_cell_count",
            "new_cell_count",
            "cached_aphia_id",
        )
    )


def audit_release(spark: SparkSession, folder: str) -> DataFrame:
    """Return a ``verdict`` for every expected or existing ``path`` under ``footprints/`` and ``monthly/``.

    In order of precedence: 'missing', 'stray' (not in the catalog), 'unreadable', 'mismatch' (with its catalog entry or
    the index), 'stale' and 'ok'. A monthly file is stale if it has ``outside_cells`` (cells absent from the species'
    footprint) or ``excess_years`` (years in which it has more records than the catalog).
    """
    entries, footprints, monthly = run_concurrently(
        spark,
        lambda: read_whole_catalog(spark, f"{folder}/species.json"),
        lambda: materialize(_read_footprint_files(spark, folder)),
        lambda: materialize(_read_monthly_files(spark, folder)),
    )
    frames = materialize(decode_frames(monthly, "file_name"))
    expected_files = entries.selectExpr(
        "*",
        "concat(id, '.json') AS file_name",
        "explode(if(has_monthly, array('footprints', 'monthly'), array('footprints'))) AS kind",
    )
    listings = [
        list_files(spark, f"{folder}/{kind}", recursive=True).selectExpr(
            "*", f"'{kind}' AS kind", "true AS found"
        )
        for kind in ("footprints", "monthly")
    ]
    files = (
        expected_files.join(
            listings[0].union(listings[1].filter(f"file_name != '{_INDEX_FILE}'")),
            ["kind", "file_name"],
            "full",
        )
        .join(
            _extract_file_metadata(footprints, monthly, frames),
            ["kind", "file_name"],
            "left",
        )
        .join(_count_outside_cells(frames, footprints), "file_name", "left")
        .join(
            _count_excess_years(frames, expected_files.filter("kind = 'monthly'")),
            "file_name",
            "left",
        )
    )
    is_consistent = "if(kind = 'monthly', own_aphia_id <=> aphia_id AND is_indexed, own_cells <=> cell_count)"
    fault_expr = f"""CASE WHEN found IS NULL THEN 'missing' WHEN id IS NULL THEN 'stray'
                     WHEN own_id IS NULL THEN 'unreadable' WHEN own_id != id OR NOT {is_consistent} THEN 'mismatch' END"""
    violation_exprs = (
        f"if(fault IS NULL AND kind = 'monthly', coalesce({column}, 0), NULL) AS {column}"
        for column in _VIOLATION_COLUMNS
    )
    audited = files.selectExpr("*", f"{fault_expr} AS fault").selectExpr(
        "kind", "file_name", "aphia_id", "fault", *violation_exprs
    )
    verdict_expr = "coalesce(fault, if(outside_cells > 0 OR excess_years > 0, 'stale', 'ok')) AS verdict"
    return audited.selectExpr(
        "concat(kind, '/', file_name) AS path",
        "aphia_id",
        verdict_expr,
        *_VIOLATION_COLUMNS,
    )


def _build_tuple_check_sql(array_expr: str, tuple_size: int) -> str:
    return f"forall({array_expr}, numbers -> size(numbers) = {tuple_size} AND size(array_compact(numbers)) = {tuple_size})"


def _read_footprint_files(spark: SparkSession, folder: str) -> DataFrame:
    files = read_json_files(spark, f"{folder}/footprints", missing_ok=True)
    return parse_valid_documents(
        files,
        FOOTPRINT_SCHEMA,
        f"id IS NOT NULL AND {_build_tuple_check_sql('cells', 3)}",
    )


def _read_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the monthly frame files and the index, skipping any that are malformed."""
    has_valid_frames = f"{_build_tuple_check_sql('cells', 2)} AND forall(map_values(frames), frame -> {_build_tuple_check_sql('frame', 2)})"
    is_valid = f"file_name = '{_INDEX_FILE}' OR (id IS NOT NULL AND months IS NOT NULL AND {has_valid_frames})"
    files = read_json_files(spark, f"{folder}/monthly", missing_ok=True)
    schema = (
        f"{MONTHLY_SCHEMA}, aphia_id bigint, months array<string>, ids array<bigint>"
    )
    return parse_valid_documents(files, schema, is_valid)


def _extract_file_metadata(
    footprints: DataFrame, monthly: DataFrame, frames: DataFrame
) -> DataFrame:
    """Return the metadata of each readable file. A file whose frames reference an undefined cell is unreadable."""
    footprint_metadata = footprints.selectExpr(
        "file_name", "id AS own_id", "'footprints' AS kind", "size(cells) AS own_cells"
    )
    indexed_ids = monthly.filter(f"file_name = '{_INDEX_FILE}'").selectExpr(
        "explode(ids) AS own_id", "true AS is_indexed"
    )
    monthly_metadata = (
        monthly.selectExpr(
            "file_name", "id AS own_id", "'monthly' AS kind", "aphia_id AS own_aphia_id"
        )
        .join(
            frames.filter("lng IS NULL").select("file_name").distinct(),
            "file_name",
            "left_anti",
        )
        .join(indexed_ids.distinct(), "own_id", "left")
        .fillna({"is_indexed": False})
    )
    return footprint_metadata.unionByName(monthly_metadata, allowMissingColumns=True)


def _count_outside_cells(frames: DataFrame, footprints: DataFrame) -> DataFrame:
    join_keys = ["file_name", "lng", "lat"]
    outside_cells = (
        frames.select(join_keys)
        .distinct()
        .join(explode_cells(footprints, "cells", "file_name"), join_keys, "left_anti")
    )
    return outside_cells.groupBy("file_name").agg(F.expr("count(*) AS outside_cells"))


def _count_excess_years(frames: DataFrame, entries: DataFrame) -> DataFrame:
    yearly_counts = frames.groupBy(
        "file_name", F.expr("substring_index(ym, '-', 1) AS year")
    ).agg(F.expr("sum(n) AS n"))
    exceeds_catalog = "array_contains(cast(years AS array<string>), year) AND n > coalesce(year_counts[year], 0)"
    excess_years = yearly_counts.join(
        entries.select("file_name", "years", "year_counts"), "file_name"
    ).filter(exceeds_catalog)
    return excess_years.groupBy("file_name").agg(F.expr("count(*) AS excess_years"))
