"""Builders for small landing folders whose expected results can be computed by hand. All data is synthetic."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichegrid.sources.landing import SCHEMAS
from tests.builders import make_record, write_dump

# Test grid axes. A cell in the northern row has half the area of a cell on the equator.
LATS, LONS = (0, 60), (0, 10, 20)


def make_sightings(
    taxon: int | None,
    lng: float | None = 0,
    lat: float | None = 0,
    on: str = "2016-7-1",
    times: int = 1,
    **kwargs,
):
    """Return ``times`` copies of a sighting record. Empty parts of the date ``on`` become null."""
    return [
        make_record(
            0, taxon, lng, lat, tuple(part or None for part in on.split("-")), **kwargs
        )
    ] * times


def taxon(aphia_id: int, **overrides) -> dict:
    """Build a ``taxa`` row, defaulting to an accepted marine species."""
    return {
        "aphia_id": aphia_id,
        "taxon_rank": "Species",
        "taxonomic_status": "accepted",
        "is_marine": True,
    } | overrides


def write_table(folder: Path, name: str, rows: Sequence[dict]) -> None:
    table = pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )
    pq.write_table(table, folder / f"{name}.parquet")


def write_landing(
    folder: Path,
    sightings: Sequence[Sequence[dict]] = (),
    taxa: Sequence[dict] = (),
    listed: Mapping[int, int] | None = None,
    grids: Mapping[str, Sequence[float]] | None = None,
    quotas: Sequence[tuple] = ((0, "Alphidae", "seal", 99),),
) -> str:
    """Write the landing tables to ``folder`` and return its path.

    ``listed`` maps each species ID to its checklist record total. ``grids`` maps a month (``YYYYMM``) or day
    (``YYYYMMDD``) to six SST readings.
    """
    records = [row for group in sightings for row in group]
    write_dump(
        folder / "occurrences.parquet",
        [row | {"record_id": record_id} for record_id, row in enumerate(records)],
    )
    entries = [
        {
            "taxonID": taxon_id,
            "taxonRank": "Species",
            "taxonomicStatus": "accepted",
            "is_marine": True,
            "records": total,
        }
        for taxon_id, total in (listed or {}).items()
    ]
    page = {
        "page_id": 1,
        "taxon": "Alphidae",
        "page_offset": 0,
        "body": json.dumps({"results": entries}),
    }
    grid_files = {
        f"daily/{day[:6]}/t.{(day + '01')[:8]}.nc": readings
        for day, readings in (grids or {}).items()
    }
    tables = {
        "taxa": taxa,
        "taxon_quotas": [
            dict(zip(("priority", "taxon", "display_group", "top_n"), quota))
            for quota in quotas
        ],
        "checklist_pages": [page],
        "sst_files": [{"file_key": file_key} for file_key in grid_files],
        "sst_blocks": [
            {
                "block_id": block_id,
                "file_key": file_key,
                "zlev": 0,
                "lat": LATS,
                "lon": LONS,
                "sst": readings,
            }
            for block_id, (file_key, readings) in enumerate(grid_files.items())
        ],
    }
    for name, rows in tables.items():
        write_table(folder, name, rows)
    return str(folder)
