"""Export the JSON documents loaded by the map client. Each export replaces its own files in the published folder.

Replaced files are archived next to that folder, never inside it. Input DataFrames are read more than once, so they
should be materialized.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.jsontext import (
    to_unclosed_json_object,
    to_json_string,
    to_json_number_array,
    to_json_value,
    replace_non_finite,
)
from nichegrid.functions.numbers import round_finite
from nichegrid.operators.counts import cell_universe
from nichegrid.operators.dictionary import (
    CENTRE_DECIMALS,
    build_cell_dictionary,
    encode_cells,
    build_frame_dictionaries,
)
from nichegrid.operators.field import Field
from nichegrid.operators.joins import lookup
from nichegrid.session import run_concurrently, materialize
from nichegrid.settings import COARSE_PRECISION, DISPLAY_GROUPS
from nichegrid.sinks.documents import (
    build_array_section,
    build_keyed_array_section,
    single_file_df,
    unclosed_json_object,
    text,
    write_documents,
)

SOURCES = {
    "sightings": "species checklist and occurrence dump",
    "sst": "daily sea-surface temperature grids, averaged by month",
}

# Dense cells come first so that sparse ones are drawn on top of them.
DRAW_ORDER = ("-n", "lng", "lat")


def export_catalog(
    folder: str,
    catalog: DataFrame,
    footprints: DataFrame,
    generated: str,
    months: Sequence[str],
    years: range,
) -> None:
    """``species.json``: the shared axes and every species' catalog entry, without its cells."""
    entries = catalog.selectExpr(
        "'species.json' AS path",
        "species_id",
        "has_monthly",
        """struct(species_id AS id, aphia_id, scientific_name, string(NULL) AS common_name, display_group AS `group`,
                  taxonomy, sighting_count, cell_count, first_year, last_year,
                  struct(sst_mean AS mean, sst_p10 AS p10, sst_p90 AS p90, sst_amp AS amp) AS sst,
                  year_counts, series_sst) AS entry""",
    )
    entry_prefix = to_unclosed_json_object(
        replace_non_finite(F.col("entry"), entries.schema["entry"].dataType)
    )
    entry_json = F.concat(
        entry_prefix, F.expr("""if(has_monthly, ',"has_monthly":true}', '}')""")
    )
    metadata = {
        "generated": generated,
        "months": months,
        "years": [*years],
        "groups": DISPLAY_GROUPS,
        "sources": SOURCES,
    }
    header_df = cell_universe(footprints).selectExpr(
        "'species.json' AS path", "string(cell_universe) AS cells"
    )
    sections = [
        text(
            header_df,
            unclosed_json_object(metadata),
            ',"cell_universe":',
            F.col("cells"),
            ',"species":[',
        ),
        build_array_section(entries, entry_json, ["species_id"]),
        text(single_file_df(catalog.sparkSession, "species.json"), "]}"),
    ]
    with storage.replacing_in(catalog.sparkSession, folder, served=True) as staging_dir:
        write_documents(staging_dir, sections)


def export_listing(folder: str, published: DataFrame, generated: str) -> None:
    """A ``species.json`` that holds only each species' ids, name and cell count, which need no temperatures."""
    file_df = single_file_df(published.sparkSession, "species.json")
    entry_json = to_json_value(
        F.expr("struct(species_id AS id, aphia_id, scientific_name, cell_count)")
    )
    sections = [
        text(file_df, unclosed_json_object({"generated": generated}), ',"species":['),
        build_array_section(
            published.withColumn("path", F.lit("species.json")),
            entry_json,
            ["species_id"],
        ),
        text(file_df, "]}"),
    ]
    with storage.replacing_in(
        published.sparkSession, folder, served=True
    ) as staging_dir:
        write_documents(staging_dir, sections)


def export_footprints(folder: str, published: DataFrame, footprints: DataFrame) -> None:
    """Write ``footprints/<id>.json`` for each species, with its cells sorted by descending count."""
    files = published.selectExpr(
        "aphia_id", "species_id", "concat(species_id, '.json') AS path"
    )
    sections = [
        text(files, '{"id":', F.expr("string(species_id)"), ',"cells":['),
        build_array_section(
            lookup(footprints, files, ["aphia_id"]),
            to_json_number_array("lng", "lat", "n"),
            DRAW_ORDER,
        ),
        text(files, "]}"),
    ]
    with storage.replacing_in(
        published.sparkSession, folder, served=True
    ) as staging_dir:
        write_documents(f"{staging_dir}/footprints", sections)


def export_monthly_frames(
    folder: str,
    published: DataFrame,
    monthly: DataFrame,
    preserve_order: bool = False,
    also_indexed: DataFrame | None = None,
) -> None:
    """``monthly/<id>.json``: a species' frames, encoded with a dictionary of its own, and ``monthly/index.json``.

    A row without a count stands for an empty frame. Frames and cells of equal count are visited by their coordinates,
    or ``as_stored`` by the columns ``frame_no`` and ``pos`` that they have in a checkpoint. The index lists the files
    written here and each ``species_id`` of ``also_indexed``.
    """
    path = F.expr("concat(species_id, '.json')")
    order = ("-n", "pos") if preserve_order else DRAW_ORDER
    frames = materialize(
        lookup(monthly, published.select("aphia_id", "species_id"), ["aphia_id"]).drop(
            "aphia_id"
        )
    )
    cells = frames.filter("n IS NOT NULL")

    def build_dictionary() -> DataFrame:
        if preserve_order:
            return build_cell_dictionary(
                cells, ["frame_no", *order], within=["species_id"]
            )
        return build_frame_dictionaries(cells, "species_id")

    dictionary, months = run_concurrently(
        published.sparkSession,
        build_dictionary,
        lambda: materialize(
            frames.select("species_id", "ym").distinct().withColumn("path", path)
        ),
    )
    files = months.drop("ym").distinct()
    encoded_cells = encode_cells(cells, dictionary, within=["species_id"]).withColumn(
        "path", path
    )
    header = to_unclosed_json_object(
        F.expr("struct(species_id AS id, aphia_id, scientific_name)")
    )
    index_file_df = single_file_df(published.sparkSession, "index.json")
    index_ids = files.select("species_id")
    if also_indexed is not None:
        index_ids = index_ids.union(also_indexed)
    sections = [
        text(files.join(published, "species_id"), header, ',"months":['),
        build_array_section(months, to_json_string("ym"), ["ym"]),
        text(files, '],"cells":['),
        build_array_section(
            dictionary.withColumn("path", path),
            to_json_number_array("lng", "lat"),
            ["cell_id"],
        ),
        text(files, '],"frames":{'),
        build_keyed_array_section(
            encoded_cells,
            "ym",
            to_json_number_array("cell_id", "n"),
            order,
            keys=months,
        ),
        text(files, "}}"),
        text(index_file_df, '{"ids":['),
        build_array_section(
            index_ids.withColumn("path", F.lit("index.json")),
            F.expr("string(species_id)"),
            ["species_id"],
        ),
        text(index_file_df, "]}"),
    ]
    with storage.replacing_in(
        published.sparkSession, folder, served=True
    ) as staging_dir:
        write_documents(f"{staging_dir}/monthly", sections)


def export_density(
    folder: str,
    density: DataFrame,
    field: Field,
    grid_precision: str | int = COARSE_PRECISION,
) -> None:
    """``cells.json`` and ``density.json``: the backdrop's distinct centres, and its counts with their temperature."""
    spark = density.sparkSession
    centres = density.withColumns(
        {axis: round_finite(axis, CENTRE_DECIMALS) for axis in ("lng", "lat")}
    )
    centres_with_sst = field.for_points(centres).sample(centres)
    cells = materialize(
        centres_with_sst.select(
            "pos", "lng", "lat", "n", round_finite("sst_mean").alias("sst")
        )
    )
    dictionary = build_cell_dictionary(cells, ["pos"])
    encoded_cells = encode_cells(cells, dictionary).withColumn(
        "path", F.lit("density.json")
    )
    sections = [
        text(
            single_file_df(spark, "cells.json"),
            unclosed_json_object({"grid_precision": grid_precision}),
            ',"cells":[',
        ),
        build_array_section(
            dictionary.withColumn("path", F.lit("cells.json")),
            to_json_number_array("lng", "lat"),
            ["cell_id"],
        ),
        text(single_file_df(spark, "cells.json"), "]}"),
        text(single_file_df(spark, "density.json"), '{"cells":['),
        build_array_section(
            encoded_cells, to_json_number_array("cell_id", "n", "sst"), ["pos"]
        ),
        text(single_file_df(spark, "density.json"), "]}"),
    ]
    with storage.replacing_in(spark, folder, served=True) as staging_dir:
        write_documents(staging_dir, sections)
