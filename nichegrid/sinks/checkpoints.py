"""Writers for per-species checkpoints of monthly frames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.functions.jsontext import to_unclosed_json_object, to_json_number_array
from nichegrid.settings import FOOTPRINT_PRECISION, START_YEAR
from nichegrid.sinks.documents import build_keyed_array_section, text, write_documents

FILE_NAME_EXPR = "concat(aphia_id, '.json')"


def upsert_checkpoints(
    folder: str, monthly: DataFrame, species: DataFrame, start_year: int = START_YEAR
) -> None:
    """Write ``<aphia_id>.json`` for each species in ``monthly``, leaving other files unchanged.

    ``monthly`` is read more than once, so it should be materialized.
    """
    cells = monthly.selectExpr("*", f"{FILE_NAME_EXPR} AS path")
    files = cells.select("aphia_id", "path").distinct()
    header = F.expr(
        f"""struct(aphia_id AS taxon_id, aphia_id, scientific_name, display_group AS `group`,
        {start_year} AS start_year, '{FOOTPRINT_PRECISION}' AS grid_precision, true AS complete)"""
    )
    sections = [
        text(
            files.join(species, "aphia_id", "left"),
            to_unclosed_json_object(header),
            ',"frames":{',
        ),
        build_keyed_array_section(
            cells, "ym", to_json_number_array("lng", "lat", "n"), ["lng", "lat"]
        ),
        text(files, "}}"),
    ]
    write_documents(folder, sections)


def overwrite_checkpoints(
    folder: str, monthly: DataFrame, species: DataFrame, start_year: int = START_YEAR
) -> None:
    """Replace the entire contents of ``folder`` with the checkpoints for ``monthly``."""
    with storage.replacing(monthly.sparkSession, folder) as staging_dir:
        upsert_checkpoints(staging_dir, monthly, species, start_year)
