"""Read the published JSON documents back into flat rows, decoding them as a client would."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators.joins import lookup
from nichegrid.sources.documents import read_document, read_documents, explode_cells

CATALOG_SCHEMA = """generated string, months array<string>, years array<int>, cell_universe bigint,
    species array<struct<
        id: bigint, aphia_id: bigint, scientific_name: string, `group`: string, sighting_count: bigint,
        cell_count: bigint, first_year: int, last_year: int,
        sst: struct<mean: double, p10: double, p90: double, amp: double>,
        year_counts: map<string, bigint>, series_sst: array<double>, has_monthly: boolean>>"""
FOOTPRINT_SCHEMA = "id bigint, cells array<array<double>>"
MONTHLY_SCHEMA = (
    "id bigint, cells array<array<double>>, frames map<string, array<array<bigint>>>"
)


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per species of ``species.json``, with the document's ``months`` and ``cell_universe``."""
    catalog = read_document(spark, f"{folder}/species.json", CATALOG_SCHEMA)
    return catalog.selectExpr(
        "months", "cell_universe", "inline(species)"
    ).withColumnRenamed("id", "species_id")


def read_footprints(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``footprints/`` as one row per cell."""
    files = read_documents(spark, f"{folder}/footprints", FOOTPRINT_SCHEMA)
    footprints = files.selectExpr(
        "*", "id AS species_id", "concat('footprints/', file_name) AS path"
    )
    return explode_cells(footprints, "cells", "species_id", "path")


def read_monthly_frames(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``monthly/`` as one row per frame entry, looking up coordinates in each file's own cell dictionary."""
    files = read_documents(
        spark, f"{folder}/monthly", MONTHLY_SCHEMA
    ).withColumnRenamed("id", "species_id")
    return decode_frames(files, "species_id")


def decode_frames(files: DataFrame, key: str) -> DataFrame:
    """Decode monthly files, each identified by the ``key`` column, into one row per frame entry.

    An unmatched ``cell_id`` gets null coordinates.
    """
    dictionaries = explode_cells(files, "cells", key)
    frames = files.selectExpr("*", "explode(frames) AS (ym, frame)")
    entries = frames.selectExpr("*", "posexplode(frame) AS (place, entry)").selectExpr(
        key, "ym", "bigint(place) AS pos", "entry[0] AS cell_id", "entry[1] AS n"
    )
    decoded = lookup(
        entries,
        dictionaries.selectExpr(key, "pos AS cell_id", "lng", "lat"),
        [key, "cell_id"],
        "left",
    )
    return decoded.select(key, "ym", "pos", "cell_id", "lng", "lat", "n")


def read_monthly_index(spark: SparkSession, folder: str) -> DataFrame:
    index = read_document(spark, f"{folder}/monthly/index.json", "ids array<bigint>")
    return index.selectExpr("explode(ids) AS species_id")


def read_density(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of ``density.json``, with their centres from ``cells.json``."""

    def read_cells(file_name: str) -> DataFrame:
        document = read_document(
            spark, f"{folder}/{file_name}", "cells array<array<double>>"
        )
        return document.selectExpr("posexplode(cells) AS (place, cell)")

    centres = read_cells("cells.json").selectExpr(
        "bigint(place) AS cell_id", "cell[0] AS lng", "cell[1] AS lat"
    )
    entries = read_cells("density.json").selectExpr(
        "bigint(place) AS pos",
        "bigint(cell[0]) AS cell_id",
        "bigint(cell[1]) AS n",
        "cell[2] AS sst",
    )
    return lookup(entries, centres, ["cell_id"], "left").select(
        "pos", "cell_id", "lng", "lat", "n", "sst"
    )
