"""Generate a small synthetic landing directory with more edge cases than real data usually has.

The data is skewed: one species accounts for a third of the records and one record has hundreds of duplicates. The grid
is irregular and its blocks interleave. Parent and synonym links contain cycles. Some documents and archives are
deliberately corrupt.
"""

from __future__ import annotations

import json
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from nichegrid.functions.dates import month_range
from tests.builders import npz, make_record, write_dump

LATS = [71.5, 40.25, 33.1, 4.0, -2.0, -38.7, -80.0]
LONS = [0.0, 12.5, 47.3, 100.0, 180.0, 181.5, 250.0, 301.2, 359.0]
SAMPLE_LOCATIONS = [
    (6.25, 1.0),
    (179.9, 36.0),
    (-179.9, 36.0),
    (-110.0, -20.0),
    (50.0, 89.8),
    (0.0, 0.0),
    (100.0, 35.0),
]
FAMILIES = ["Alphidae", "Betidae", "Gammidae ", None]
NAMES = [
    'Quota "ta" \\ ta',
    " Spatia lata ",
    "Café mañana \U0001f40b",
    "Uncus [,{ clausus}",
    None,
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "7d",
    "07",
    " 4 ",
    "2.5",
    "-1",
    "+12",
    "13",
    "31",
    "NaN",
    "1e1",
    "99999999999",
]
EDGE_CASE_YEARS = [
    *EDGE_CASE_NUMBERS,
    "2014.5",
    "2015.6",
    " 2017 ",
    "9999",
    "20160",
    "1950",
    "2016/2017",
]
EDGE_CASE_COORDINATES = [
    None,
    math.nan,
    math.inf,
    0.0,
    -0.04,
    0.25,
    -0.25,
    0.35,
    180.0,
    -180.0,
    90.0,
    350.0,
    -12345.6,
]


def write_edge_case_landing(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    write_dump(folder / "occurrences.parquet", _make_occurrences(rng))
    write_dump(folder / "occurrence_resyncs.parquet", _make_resyncs(rng))
    listing, blocks = _make_grids(rng)
    quotas = [
        (5, "Betidae", "seal", 4),
        (0, "Alphidae", "shark", 5),
        (2, "Ordiformes", "fish", 9),
    ]
    quotas += [
        (3, "Alphidae", "other", 7),
        (4, "Gammidae", "seabird", 3),
        (1, "Gammidae ", "cetacean", 0),
    ]
    float_list = pa.list_(pa.float32())
    string = pa.string()
    int64 = pa.int64()
    lineage_fields = dict.fromkeys(
        ("phylum_name", "class_name", "order_name", "family_name"), string
    )
    taxon_fields = dict(
        aphia_id=int64,
        parent_id=int64,
        accepted_id=int64,
        scientific_name=string,
        taxon_rank=string,
    )
    tables = {
        "taxa": (
            dict(
                taxon_fields,
                taxonomic_status=string,
                is_marine="bool",
                is_brackish="bool",
                **lineage_fields,
            ),
            _make_taxa(rng),
        ),
        "taxon_quotas": (
            dict(priority=int64, taxon=string, display_group=string, top_n="int32"),
            quotas,
        ),
        "checklist_pages": (
            dict(page_id=int64, taxon=string, page_offset=int64, body=string),
            _make_pages(rng),
        ),
        "density_features": (
            dict(feature_no=int64, feature=string),
            _make_features(rng),
        ),
        "sst_files": (
            dict(file_key=string, modified_at=pa.timestamp("us", "UTC")),
            listing,
        ),
        "sst_blocks": (
            dict(
                block_id=int64,
                file_key=string,
                zlev="int32",
                lat=float_list,
                lon=float_list,
                sst=float_list,
            ),
            blocks,
        ),
        "field_archives": (
            dict(archive_id=int64, payload="binary"),
            list(enumerate(_make_archives())),
        ),
        "frame_checkpoints": (
            dict(file_name=string, body=string),
            list(_make_checkpoints().items()),
        ),
    }
    for name, (fields, rows) in tables.items():
        pq.write_table(
            pa.table(list(zip(*rows)), schema=pa.schema(fields)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def _make_random_record(
    rng: random.Random, record_id: int, dataset_id: int, loaded_at: str
) -> dict:
    def maybe_inject_edge_case(value: object, edge_cases: list) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else value

    taxon_id = 1 if rng.random() < 1 / 3 else rng.randrange(2, 46)
    location = SAMPLE_LOCATIONS[
        (taxon_id + rng.randrange(3 if taxon_id > 1 else 7)) % len(SAMPLE_LOCATIONS)
    ]
    lng, lat = (
        maybe_inject_edge_case(round(rng.gauss(coord, 0.5), 2), EDGE_CASE_COORDINATES)
        for coord in location
    )
    date_parts = maybe_inject_edge_case(
        str(rng.randrange(2014, 2020)), EDGE_CASE_YEARS
    ), *(
        maybe_inject_edge_case(str(rng.randint(1, max_value)), EDGE_CASE_NUMBERS)
        for max_value in (12, 30)
    )
    row = make_record(
        record_id,
        maybe_inject_edge_case(taxon_id, [None, 999]),
        lng,
        lat,
        date_parts,
        dataset_id,
        loaded_at,
        maybe_inject_edge_case(False, [True, None]),
    )
    return row | {"interpreted": None} if record_id % 211 == 0 else row


def _make_occurrences(rng: random.Random) -> list[dict]:
    load_times = (
        datetime(2015, 1, 1) + timedelta(hours=rng.randrange(36_000))
        for _ in range(3000)
    )
    records = [
        _make_random_record(rng, i, rng.randrange(9), loaded_at.isoformat())
        for i, loaded_at in enumerate(load_times)
    ]
    records += [make_record(4000, 2, loaded="2016-12-31T23:59:59")] * 400 + rng.sample(
        records, 60
    )
    records += [
        row | {"record_id": 5000 + i, "dataset_id": 9}
        for i, row in enumerate(records[:90])
    ]
    records += [
        make_record(6000, 3, 0.0, 5.0, ("2016", "07", "2")),
        make_record(6001, 3, -0.0, 5.0, ("2016", "7", "2"), dataset=2),
    ]
    rng.shuffle(records)
    return records


def _make_resyncs(rng: random.Random) -> list[dict]:
    loads = [(2, "2019-05-01", 150), (2, "2019-03-01", 80), (77, "2019-04-01", 40)]
    records = [
        _make_random_record(rng, i, dataset_id, load_date)
        for dataset_id, load_date, size in loads
        for i in range(size)
    ]
    return [*records, make_record(1, dataset=3, loaded="2019-02-01", dropped=True)]


def _make_taxa(rng: random.Random) -> list[tuple]:
    parents = {
        50: None,
        51: 50,
        52: 51,
        53: 54,
        54: 55,
        55: 53,
        56: 56,
        57: 404,
        58: 59,
        59: 58,
        60: 55,
    }
    parents |= {taxon: taxon - 1 for taxon in range(61, 80)} | {
        taxon: rng.randrange(50, 80) for taxon in range(1, 44)
    }
    synonyms = {2: 2, 5: 404, 6: 5, 7: 8, 8: 7, 9: 7} | {
        taxon: taxon + 1 for taxon in range(20, 37)
    }
    return [
        (
            taxon,
            parent,
            synonyms.get(taxon),
            NAMES[taxon % 5],
            "Species" if taxon < 42 else "Genus",
            "accepted" if taxon % 9 else "Accepted",
            [True, True, None, False][taxon % 4],
            [None, True][taxon % 3 == 0],
            "Phylozoa",
            [None, "Classia"][taxon % 7 > 0],
            "Ordiformes",
            FAMILIES[taxon % 4],
        )
        for taxon, parent in parents.items()
    ]


def _make_pages(rng: random.Random) -> list[tuple]:
    def make_entry(taxon_id: int | None, record_count: int | None) -> dict:
        fields = {
            "taxonID": taxon_id,
            "scientificName": rng.choice(NAMES),
            "taxonRank": "Species",
            "records": record_count,
        }
        fields |= {
            "taxonomicStatus": "accepted",
            "is_marine": True,
            "family": rng.choice(FAMILIES),
            "class": "Classia",
        }
        overrides = rng.choice(
            [{}] * 6
            + [
                {"is_marine": None, "is_brackish": True},
                {"is_marine": False},
                {"taxonRank": "species"},
            ]
        )
        return fields if taxon_id == 1 else fields | overrides

    def make_page() -> str:
        taxon_ids = [rng.choice([None, *range(2, 52)]) for _ in range(rng.randrange(9))]
        results = [
            make_entry(taxon_id, rng.choice([None, 0, 10, 10, 50, 50, 700]))
            for taxon_id in taxon_ids
        ]
        return json.dumps(
            {"total": 3, "results": results},
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )

    taxa = ("Alphidae", "Betidae", "Gammidae ", "Ordiformes", "Unwanted")
    pages = [
        (taxon, offset, make_page())
        for taxon in taxa
        for offset in (70_000, 0, 8, 8, 16, 2**40)
    ]
    pages += [
        ("Alphidae", 3, json.dumps({"results": [make_entry(1, 9000), {}]})),
        ("Betidae", 16, '{"results": []}'),
    ]
    malformed_bodies = [
        None,
        "",
        "[]",
        "<html>502</html>",
        '{"error": "slow down"}',
        '{"results": null}',
        '{"results": {}}',
    ]
    malformed_bodies += [
        make_page()[:-1],
        make_page()[:-2],
        make_page() + " x",
        make_page() + make_page(),
        f"[{make_page()}]",
        "{'results': []}",
    ]
    pages += [(taxa[i % 4], 8, body) for i, body in enumerate(malformed_bodies)]
    return [(page_id, *row) for page_id, row in enumerate(pages)]


def _make_features(rng: random.Random) -> list[tuple]:
    def make_feature(west: float, south: float, properties: dict) -> str:
        ring = [
            [west, south],
            [west + 11.25, south],
            [west + 3, south + 5.625],
            [west, south],
        ]
        geometry = {"type": "Polygon", "coordinates": [ring, [[0, 0], [179, 89]]]}
        return json.dumps({"properties": properties, "geometry": geometry})

    corners = [
        (rng.randrange(-16, 16) * 11.25, rng.randrange(-16, 16) * 5.625)
        for _ in range(25)
    ]
    corners += [
        corners[3],
        (corners[0][0] + 0.00002, corners[0][1]),
        (0.625, -1.8125),
        (-5.59375, 0),
    ]
    features = [
        make_feature(*corner, {"n": rng.choice([1, 1, 5, -2, 3_000_000_000])})
        for corner in corners
    ]
    features += [
        make_feature(0, 0, properties) for properties in ({"n": 0}, {"n": None}, {})
    ]
    features += [features[0][:-1], '{"properties": {"n": 4}, "geometry": null}']
    features += [
        f'{{"properties": {{"n": 4}}, "geometry": {{"coordinates": {rings}}}}}'
        for rings in ("[]", "[[]]")
    ]
    return list(zip(rng.sample(range(-50, 10**6), len(features)), features))


def _make_grids(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    def make_reading(month_idx: int, y: int, x: int) -> float | None:
        if y == 6 or (x in (2, 3) and y < 4) or month_idx == 9:
            return math.nan
        if rng.random() < 0.03:
            return rng.choice([None, math.inf, -999.0, 99.9])
        seasonality = 3 * math.sin(month_idx * math.pi / 6 + y)
        anomaly = 3 * (20 <= month_idx <= 23 and x in (4, 5))
        return 25 - abs(LATS[y]) / 3 + seasonality + anomaly + rng.gauss(0, 1)

    listing, blocks = [], []
    for month_idx, month in enumerate(month_range("2014-12", date(2019, 1, 1))):
        yyyymm = month.replace("-", "")
        days = (
            []
            if month_idx == 15
            else sorted(rng.sample(range(1, 29), rng.randint(1, 5)))
        )
        file_names = [f"t.{yyyymm}{day:02d}.nc" for day in days] + [
            f"t.{yyyymm}{day:02d}_early.nc" for day in days[:1]
        ]
        for name in [
            *file_names,
            "index.txt",
            f"t.{yyyymm}01.NC",
            *["undated.nc"][: month_idx == 4],
        ]:
            file_key = f"daily/{yyyymm}/{name}"
            delay = timedelta(days=rng.choice([30] * 9 + [2000]))
            listing.append(
                (
                    file_key,
                    datetime.strptime(month, "%Y-%m").replace(tzinfo=UTC) + delay,
                )
            )
            for ys in (
                []
                if month_idx == 30 or rng.random() < 0.1
                else [[0, 2, 4, 6], [5, 3, 1]][month_idx == 12 :]
            ):
                for xs in (
                    ([0, 1, 2, 3], [4, 5, 6, 7, 8]) if month_idx % 2 else (range(9),)
                ):
                    sst = [make_reading(month_idx, y, x) for y in ys for x in xs][
                        rng.random() < 0.02 :
                    ]
                    blocks.append(
                        (
                            file_key,
                            rng.choice([0] * 15 + [None, 1]),
                            [LATS[y] for y in ys],
                            [LONS[x] for x in xs],
                            sst,
                        )
                    )
    blocks.append(("daily/201603/a.20160301.nc", 0, [1.0], [1.0], [5.0]))
    return listing, [(block_id, *block) for block_id, block in enumerate(blocks)]


def _make_archives() -> list[bytes]:
    def make_archive(
        lats: list[float], lons: list[float], **overrides: np.ndarray | None
    ) -> bytes:
        sst = (
            np.random.default_rng(len(lats))
            .normal(15, 20, (2, len(lats), len(lons)))
            .astype("float32")
        )
        sst.flat[::5], sst.flat[1::11] = np.nan, -np.inf
        arrays = {
            "months": np.array(["2013-02", "2011-07"]),
            "lats": np.float32(lats),
            "lons": np.float32(lons),
            "sst": sst,
        }
        return npz(
            **{
                name: array
                for name, array in (arrays | overrides).items()
                if array is not None
            }
        )

    valid_archive = make_archive([1.5, 0.5, 1.0, 1.0, 0.3], [6.5, 5.5, 6.1, 7.0])
    return [
        valid_archive,
        make_archive([37.0, 35.0], [179.5, 180.0, -179.5]),
        make_archive([-90.0, 0.0, 90.0], [-180.0, -100.0, 0.0, 0.0, 180.0]),
        make_archive([20.0], [10.0]),
        make_archive([-60.0, -61.0], [3.0, 4.0]),
        make_archive([], [3.0]),
        valid_archive[:-9],
        b"",
        make_archive([1.0], [6.0], lats_typo=np.float32([1]), sst=None),
        make_archive([1.0], [6.0], sst=np.zeros((2, 2, 1), "float32")),
        make_archive([1.0], [6.0], months=np.array(["2013-02", None], object)),
    ]


def _make_checkpoints() -> dict[str, str]:
    def make_document(
        taxon: int | None, indent: int | None = None, **overrides: object
    ) -> str:
        frames = {
            "2017-03": [[1.25, -2.0, 4], [1.25, -2.0, 1]],
            "2015-01": [[0, 0, 2]],
            "2016-01": [],
        }
        fields = {
            "aphia_id": taxon,
            "grid_precision": "0.1deg",
            "complete": True,
            "frames": frames,
        }
        return json.dumps(fields | overrides, indent=indent)

    factories = [
        lambda taxon: make_document(taxon, indent=2),
        make_document,
        lambda taxon: make_document(taxon)[:-1],
        lambda taxon: make_document(taxon) + "}",
        lambda taxon: make_document(taxon + 1),
        lambda taxon: make_document(taxon, complete=False),
        lambda taxon: make_document(taxon, grid_precision=3),
        lambda taxon: make_document(taxon, frames={}),
        lambda taxon: make_document(None),
        lambda taxon: "",
    ]
    misnamed_files = {
        name: make_document(1)
        for name in ("1_copy.json", "1.json.tmp", "1.JSON", "_1.json", ".hidden")
    }
    return {
        f"{taxon}.json": factories[taxon % len(factories)](taxon)
        for taxon in range(1, 36)
    } | misnamed_files
