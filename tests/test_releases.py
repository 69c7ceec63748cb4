"""Test publishing from a snapshot and array archives, and auditing the resulting release. All data is synthetic."""

import json
import math
import shutil
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.operators.niche import thermal_niche
from nichegrid.plans.field import read_field, write_archive_field
from nichegrid.plans.publish import publish_snapshot
from nichegrid.plans.releases import audit_release, diff_catalogs
from nichegrid.queries import niches, releases, temperature
from nichegrid.sources.landing import SCHEMAS
from tests.builders import (
    FOOTPRINT_SCHEMA,
    get_file_stats,
    frame,
    npz,
    load_json_documents,
    rows,
)
from tests.comparison import (
    assert_same_rows,
    run_reference_sql,
    compute_reference_field,
)
from tests.small_landing import make_sightings, write_landing, write_table

AS_OF = date(2016, 12, 31)


def write_json(path, document):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(json.dumps(document))
    return str(path)


def store_archives(spark, field_dir, *payloads):
    write_archive_field(
        frame(spark, SCHEMAS["field_archives"], list(enumerate(payloads))),
        str(field_dir),
    )
    return read_field(spark, str(field_dir))


def publish(spark, base_dir, checkpoints="checkpoints", field="field"):
    publish_snapshot(
        spark,
        *(f"{base_dir}/{name}" for name in ("snapshot", field, checkpoints)),
        AS_OF,
        f"{base_dir}/site",
    )


@pytest.fixture(scope="module")
def release(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("release")
    species = [
        {
            "aphia_id": 7,
            "records_total": 9,
            "cells": [[10, 0, 3], [10, 2, 1]],
            "year_counts": {"2015": 4},
        },
        {"aphia_id": 8, "records_total": 99, "cells": []},
        *(
            {"aphia_id": aphia_id, "cells": [[11, 1, 1]], "year_counts": {"2016": 1}}
            for aphia_id in (20, 21, 22)
        ),
    ]
    write_json(
        base_dir / "snapshot" / "snapshot.json",
        {"species": species, "density": [[10.2, 0.4, 5]]},
    )
    frames = {
        "2016-07": [[10, 2, 1], [10.00001, 0, 1], [10, 2, 1]],
        "2015-01": [[10, 0, 1], [5, 5, 2]],
        "2015-02": [],
    }
    checkpoints = {
        7: frames,
        8: frames,
        20: {"2016-01": [[11, 1, 1]]},
        21: {"2016-01": []},
    }
    for aphia_id, species_frames in checkpoints.items():
        write_json(
            base_dir / "checkpoints" / f"{aphia_id}.json",
            {"aphia_id": aphia_id, "complete": True, "frames": species_frames},
        )
    january_sst = np.arange(5, 11, dtype="float32").reshape(3, 2)
    archive = npz(
        months=["2015-01", "2015-07"],
        lats=[2, 1, 0],
        lons=[10, 11],
        sst=[january_sst[::-1], january_sst[::-1] + 10],
    )
    store_archives(spark, base_dir / "field", archive)
    publish(spark, base_dir)
    return base_dir


def test_single_archive_field_supports_sampling(spark, release):
    field = read_field(spark, f"{release}/field")
    points_df = frame(spark, "lng double, lat double", [(10.2, 0.4), (10.9, 1.6)])
    assert rows(field.sample(points_df).select("yi", "xi", "sst_mean")) == [
        (0, 0, 10),
        (2, 1, 15),
    ]
    assert rows(
        thermal_niche(frame(spark, FOOTPRINT_SCHEMA, [(1, 10, 0, 1)]), field)
    ) == [(1, 1, 10, 10, 10, 10, [5, 15])]


def test_archive_field_averages_overlaps_and_preserves_empty_months_and_points(
    spark, tmp_path
):
    sst = [[[1, math.inf], [9, 9]], [[math.nan] * 2] * 2]
    first = npz(
        months=["2012-01", "2012-03"], lats=[-0.0, math.nan], lons=[5, 7], sst=sst
    )
    second = npz(months=["2012-01"], lats=[0.0, 0.0], lons=[5], sst=[[[50], [99]]])
    field = store_archives(
        spark, tmp_path / "field", first, b"cut off on purpose", second
    )
    assert (field.months, field.grid.shape) == (("2012-01", "2012-03"), (1, 2))
    assert rows(field.values) == [("2012-01", 0, 0, 0, 5, 50)]
    assert rows(
        spark.read.parquet(f"{tmp_path}/field/unreadable_archives").select("archive_id")
    ) == [(1,)]
    stats_before = get_file_stats(tmp_path)
    with pytest.raises(MissingInputError, match="no archive"):
        store_archives(spark, tmp_path / "field", b"")
    assert get_file_stats(tmp_path) == stats_before


def test_archive_field_equals_mean_of_imported_values(spark, sample_dir):
    sst_by_key = defaultdict(list)
    for row in (
        temperature.import_field_archives(spark, sample_dir)
        .filter("sst IS NOT NULL")
        .collect()
    ):
        sst_by_key[row.ym, row.lat, row.lon].append(row.sst)
    stored_df = temperature.store_archive_field(spark, sample_dir).select(
        "ym", "lat", "lon", "sst"
    )
    assert_same_rows(
        stored_df.toArrow(),
        [(*key, np.mean(values)) for key, values in sst_by_key.items()],
    )


def test_publish_snapshot_processes_frames_in_stored_order(release):
    documents = load_json_documents(release / "site")
    first, *others = documents["species.json"]["species"]
    assert (first["aphia_id"], first["series_sst"], first["year_counts"]) == (
        7,
        [6, 16],
        {"2015": 4},
    )
    assert [(entry["aphia_id"], entry.get("has_monthly")) for entry in others] == [
        (20, True),
        (21, True),
        (22, None),
    ]
    assert documents["monthly/0.json"]["cells"] == [[10, 2], [10, 0], [5, 5]]
    expected_frames = {
        "2015-01": [[2, 2], [1, 1]],
        "2015-02": [],
        "2016-07": [[0, 1], [1, 1], [0, 1]],
    }
    assert documents["monthly/0.json"]["frames"] == expected_frames
    assert (documents["monthly/2.json"]["cells"], documents["monthly/index.json"]) == (
        [],
        {"ids": [0, 1, 2]},
    )
    assert documents["density.json"] == {"cells": [[0, 5, 10]]}


def test_republish_removes_stale_files_and_missing_input_leaves_output_unchanged(
    spark, release, tmp_path
):
    base_dir = shutil.copytree(release, tmp_path / "copy")
    stats_before = get_file_stats(base_dir)
    with pytest.raises(MissingInputError, match="temperature field"):
        publish(spark, base_dir, field="nowhere")
    assert get_file_stats(base_dir) == stats_before
    write_json(
        base_dir / "snapshot" / "snapshot.json",
        {"species": [{"aphia_id": 7, "cells": [[10, 0, 3]]}]},
    )
    publish(spark, base_dir, checkpoints="nowhere")
    assert sorted(get_file_stats(base_dir / "site")) == [
        "cells.json",
        "density.json",
        "footprints/0.json",
        "species.json",
    ]


def test_audit_flags_frames_inconsistent_with_snapshot_as_stale(spark, release):
    stats_before = get_file_stats(release)
    assert rows(audit_release(spark, f"{release}/site")) == [
        *(
            (f"footprints/{species_id}.json", aphia_id, "ok", None, None)
            for species_id, aphia_id in enumerate((7, 20, 21, 22))
        ),
        ("monthly/0.json", 7, "stale", 1, 1),
        ("monthly/1.json", 20, "ok", 0, 0),
        ("monthly/2.json", 21, "ok", 0, 0),
    ]
    assert get_file_stats(release) == stats_before


@pytest.mark.parametrize("padding", [0, 5 << 20])
def test_audit_reports_all_error_types_regardless_of_file_size(
    spark, release, tmp_path, padding
):
    site_dir = shutil.copytree(release / "site", tmp_path / "site")
    documents = load_json_documents(site_dir)
    # Intentionally corrupt the published files.
    documents["species.json"]["species"][3]["has_monthly"] = True
    write_json(site_dir / "species.json", documents["species.json"])
    write_json(site_dir / "footprints/0.json", {"id": 0, "cells": [[10, 0, 3]]})
    (site_dir / "footprints/1.json").write_text(
        '{"id": 1, "cells": [[11, 1, 1], [11, 2, 1], [11, 3, 1], [1,,1]]}'
    )
    write_json(site_dir / "footprints/2.json", {"id": 2, "cells": [[11, 1]]})
    (site_dir / "footprints/3.json").write_text("")
    write_json(site_dir / "footprints/old/0.json", {})
    write_json(
        site_dir / "monthly/0.json", documents["monthly/0.json"] | {"cells": [[10, 2]]}
    )
    write_json(site_dir / "monthly/index.json", {"ids": [0, 1]})
    for path in site_dir.glob("*/*.json"):
        path.write_text(path.read_text().replace("[[", f"[{' ' * padding}[", 1))
    assert [
        (path, *rest) for path, _, *rest in rows(audit_release(spark, str(site_dir)))
    ] == [
        ("footprints/0.json", "mismatch", None, None),
        *(
            (f"footprints/{species_id}.json", "unreadable", None, None)
            for species_id in (1, 2, 3)
        ),
        ("footprints/old/0.json", "stray", None, None),
        ("monthly/0.json", "unreadable", None, None),
        ("monthly/1.json", "stale", 1, 0),
        ("monthly/2.json", "mismatch", None, None),
        ("monthly/3.json", "missing", None, None),
    ]


def test_missing_or_malformed_catalog_raises_and_self_diff_has_no_changes(
    spark, release, tmp_path
):
    valid_catalog_path = f"{release}/site/species.json"
    with pytest.raises(MissingInputError, match="catalog"):
        audit_release(spark, str(tmp_path))
    for body in ("", '{"species": [{"id": 0}', "{}"):  # Intentionally malformed
        (tmp_path / "species.json").write_text(body)
        with pytest.raises(SchemaError, match="unreadable"):
            diff_catalogs(spark, valid_catalog_path, f"{tmp_path}/species.json")
    assert rows(
        diff_catalogs(spark, valid_catalog_path, valid_catalog_path)
        .select("status")
        .distinct()
    ) == [("same",)]


def test_catalog_changes_identify_species_in_client_cached_files(spark, tmp_path):
    def make_page(page_id, totals):
        taxon_fields = {
            "taxonRank": "Species",
            "taxonomicStatus": "accepted",
            "is_marine": True,
        }
        taxon_fields["scientificName"] = f"try {page_id}"
        results = [
            {"taxonID": aphia_id, "records": total, **taxon_fields}
            for aphia_id, total in totals.items()
        ]
        return {
            "page_id": page_id,
            "taxon": "Alphidae",
            "page_offset": 0,
            "body": json.dumps({"results": results}),
        }

    late_sightings = [
        make_sightings(1, 5, loaded="2018-07-01"),
        make_sightings(4, loaded="2018-08-01"),
    ]
    landing_dir = write_landing(
        tmp_path,
        [make_sightings(1), make_sightings(2), make_sightings(3), *late_sightings],
    )
    write_table(
        tmp_path,
        "checklist_pages",
        [make_page(1, {1: 9, 2: 8, 3: 7, 4: 6}), make_page(2, {1: 9, 3: 7, 4: 6})],
    )
    assert rows(releases.catalog_changes(spark, landing_dir)) == [
        (1, "try 2", "same", 0, 0, 1, 2, 1),
        (2, "try 1", "left", 1, None, 1, None, None),
        (3, "try 2", "moved", 2, 1, 1, 1, 2),
        (4, "try 2", "entered", None, 2, None, 1, 3),
    ]


def load_expected_frames(data_dir):
    """Return (year, lng, lat, n) cells per species from its last parseable, complete checkpoint that has frames."""
    frames = {}
    for name, body in rows(pq.read_table(f"{data_dir}/frame_checkpoints.parquet")):
        with suppress(json.JSONDecodeError):
            if (
                name.endswith(".json")
                and (checkpoint := json.loads(body)).get("complete")
                and checkpoint.get("frames")
            ):
                frames[checkpoint.get("aphia_id")] = [
                    (int(ym.split("-")[0]), round(lng, 4), round(lat, 4), n)
                    for ym, cells in checkpoint["frames"].items()
                    for lng, lat, n in cells
                ]
    return frames


def test_release_from_landing_tables_and_audit_match_reference(
    spark, sample_dir, tmp_path
):
    summary = releases.publish_from_snapshot(spark, sample_dir, str(tmp_path)).toArrow()
    common_columns = ["aphia_id", "species_id", "first_year", "last_year"]
    assert rows(summary.select(common_columns)) == rows(
        run_reference_sql("species_catalog", sample_dir).select(common_columns)
    )

    field = read_field(spark, f"{tmp_path}/field")
    frames = load_expected_frames(sample_dir)
    footprints = defaultdict(dict)
    temperatures = defaultdict(dict)
    expected_audit = []
    annual_counts = Counter(
        {
            (aphia_id, year): n
            for aphia_id, year, n in rows(
                run_reference_sql("annual_counts", sample_dir)
            )
        }
    )
    for aphia_id, lng, lat, n in rows(
        run_reference_sql("build_footprints", sample_dir)
    ):
        footprints[aphia_id][lng, lat] = n
    for ym, yi, xi, _, _, sst in rows(field.values):
        temperatures[yi, xi][ym] = sst

    def get_monthly_sst(lng, lat):
        return temperatures[
            abs(field.grid.lats.points - lat).argmin(),
            abs(field.grid.lons.points - lng).argmin(),
        ]

    for entry in summary.to_pylist():
        aphia_id, footprint, cells = (
            entry["aphia_id"],
            footprints[entry["aphia_id"]],
            frames.get(entry["aphia_id"]),
        )
        ocean_cells = [
            (monthly_sst, n)
            for coords, n in footprint.items()
            if (monthly_sst := get_monthly_sst(*coords))
        ]
        assert (entry["footprint_cells"], entry["footprint_records"]) == (
            len(footprint),
            sum(footprint.values()),
        )
        assert entry["valued_months"] == len(
            {ym for monthly_sst, _ in ocean_cells for ym in monthly_sst}
        )
        assert (entry["sst_mean"] is not None, entry["has_monthly"]) == (
            bool(ocean_cells),
            cells is not None,
        )
        if ocean_cells:
            mean = np.average(
                [np.mean([*monthly_sst.values()]) for monthly_sst, _ in ocean_cells],
                weights=[n for _, n in ocean_cells],
            )
            assert entry["sst_mean"] == pytest.approx(mean, abs=0.05 + 1e-9)
        expected_audit.append(
            (f"footprints/{entry['species_id']}.json", aphia_id, "ok", None, None)
        )
        if cells is not None:
            frame_coords = {cell[1:3] for cell in cells}
            assert (entry["frame_cells"], entry["frame_records"]) == (
                len(frame_coords),
                sum(cell[3] for cell in cells),
            )
            excess_years = sum(
                sum(n for cell_year, *_, n in cells if cell_year == year)
                > annual_counts[aphia_id, year]
                for year in range(2015, 2019)
            )
            status = (
                "stale"
                if (outside_cells := len(frame_coords - footprint.keys()))
                or excess_years
                else "ok"
            )
            expected_audit.append(
                (
                    f"monthly/{entry['species_id']}.json",
                    aphia_id,
                    status,
                    outside_cells,
                    excess_years,
                )
            )
    assert rows(audit_release(spark, f"{tmp_path}/published")) == sorted(expected_audit)


def test_thermal_habitat_area_matches_reference(spark, data_dir):
    months, lats, _, sst = compute_reference_field(data_dir)
    area_weights = np.cos(np.radians(lats))[:, None]
    cells_by_species = defaultdict(set)
    for cell in run_reference_sql("footprint_sst", data_dir).to_pylist():
        cells_by_species[cell["aphia_id"]].add((cell["yi"], cell["xi"]))
    expected = []
    for niche in run_reference_sql("thermal_niche", data_dir).to_pylist():
        for ym, values in zip(
            months,
            (
                sst
                if niche["ocean_cells"] and niche["aphia_id"] in cells_by_species
                else ()
            ),
        ):
            habitat_mask = (values >= niche["sst_p10"] - 1e-9) & (
                values <= niche["sst_p90"] + 1e-9
            )
            share = (
                (area_weights * habitat_mask).sum() / ocean_area
                if (ocean_area := (area_weights * ~np.isnan(values)).sum())
                else None
            )
            occupied_count = sum(
                habitat_mask[cell] for cell in cells_by_species[niche["aphia_id"]]
            )
            expected.append(
                (niche["aphia_id"], ym, habitat_mask.sum(), occupied_count, share)
            )
    assert_same_rows(niches.thermal_habitat_area(spark, data_dir).toArrow(), expected)
