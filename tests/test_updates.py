"""Test incremental release updates against a full rebuild from the updated inputs and a plain Python file diff."""

import json
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from nichegrid import storage
from nichegrid.errors import MissingInputError
from nichegrid.plans import updates
from nichegrid.plans.footprints import read_counts
from nichegrid.plans.refresh import refresh
from nichegrid.plans.tiles import render_tiles
from nichegrid.queries import inputs, releases
from nichegrid.sinks.png import decode_image
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import read_records
from tests.builders import get_file_stats, load_json_documents, rows, write_dump
from tests.comparison import connect_duckdb
from tests.small_landing import make_sightings, write_landing, write_table

AS_OF = date(2018, 12, 31)
CHECKLIST_TOTALS = {1: 90, 2: 80, 3: 70, 4: 60, 5: 50}

# Dataset 2 is resynced without species 2 and 3, which removes their last cells. Dataset 3 is new.
UNCHANGED_SIGHTINGS = [
    make_sightings(1, 0, 0, times=3),
    make_sightings(4, 10, 0),
    make_sightings(5, 20, 60, on="--"),
]
DELETED_SIGHTINGS = [
    make_sightings(2, 10, 0, dataset=2),
    make_sightings(3, 10, 60, dataset=2),
    make_sightings(4, 10, 0, times=2, dataset=2),
]
NEW_SIGHTINGS = [
    make_sightings(4, 20, 0, dataset=2, loaded="2019-02-01"),
    make_sightings(5, 20, 60, dataset=3, loaded="2019-01-01"),
]
SUPERSEDED_SIGHTINGS = make_sightings(3, 0, 0, dataset=2, loaded="2019-01-01")

# A late-arriving file changes February's sample, March is new, and April gains a file with identical readings.
EARLY_GRIDS = {"201501": [1, 2, 3, 4, 5, 6], "20150205": [7] * 6, "20150405": [8] * 6}
ALL_GRIDS = EARLY_GRIDS | {"20150201": [27] * 6, "201503": [9] * 6, "20150401": [8] * 6}


def make_landing(landing_dir, sightings, grids):
    feature = {
        "properties": {"n": 9},
        "geometry": {"coordinates": [[[0, 0], [20, 0], [20, 40]]]},
    }
    write_landing(landing_dir, sightings, listed=CHECKLIST_TOTALS, grids=grids)
    write_table(
        landing_dir,
        "density_features",
        [{"feature_no": 0, "feature": json.dumps(feature)}],
    )
    return str(landing_dir)


def run_build(landing, release_dir, size=8):
    refresh(landing, str(release_dir), AS_OF)
    render_tiles(
        landing.spark, f"{release_dir}/field", f"{release_dir}/sst", size, size
    )
    return release_dir


def read_published_outputs(release_dir):
    image_hashes = {
        f"sst/{path.name}": hash(decode_image(path.read_bytes()).tobytes())
        for path in release_dir.glob("sst/*.png")
    }
    manifest = {
        "sst/field.json": json.loads((release_dir / "sst" / "field.json").read_text())
    }
    return load_json_documents(release_dir / "published") | image_hashes | manifest


def get_published_file_stats(release_dir):
    return get_file_stats(release_dir / "published") | {
        f"sst/{name}": stats
        for name, stats in get_file_stats(release_dir / "sst").items()
    }


def diff_outputs(before, after):
    common_path_actions = {
        path: "kept" if before[path] == after[path] else "replaced"
        for path in before.keys() & after.keys()
    }
    return (
        dict.fromkeys(before, "removed")
        | dict.fromkeys(after, "added")
        | common_path_actions
    )


def listed(manifest_dir):
    return {
        line
        for path in manifest_dir.glob("*.txt")
        for line in path.read_text().splitlines()
    }


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    landing_dir = make_landing(
        tmp_path_factory.mktemp("early"),
        UNCHANGED_SIGHTINGS + DELETED_SIGHTINGS,
        EARLY_GRIDS,
    )
    return run_build(Landing(spark, landing_dir), tmp_path_factory.mktemp("released"))


@pytest.fixture(scope="module")
def later(tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("later")
    write_dump(
        landing_dir / "occurrence_resyncs.parquet",
        sum(NEW_SIGHTINGS, SUPERSEDED_SIGHTINGS),
    )
    return make_landing(landing_dir, UNCHANGED_SIGHTINGS + NEW_SIGHTINGS, ALL_GRIDS)


@pytest.fixture(scope="module")
def rebuilt(spark, later, tmp_path_factory):
    return run_build(Landing(spark, later), tmp_path_factory.mktemp("rebuilt"))


@pytest.fixture
def update(spark, later):
    resyncs_df = read_records(spark, f"{later}/occurrence_resyncs.parquet")
    return lambda release_dir: dict(
        rows(
            updates.update_release(
                spark, str(release_dir), resyncs_df, inputs.grids(spark, later)
            )
        )
    )


def test_update_matches_full_rebuild_and_modifies_only_changed_files(
    spark, released, rebuilt, update, tmp_path
):
    release_dir = shutil.copytree(released, tmp_path / "out")
    stats_before, expected = get_published_file_stats(release_dir), diff_outputs(
        read_published_outputs(released), read_published_outputs(rebuilt)
    )
    assert update(release_dir) == expected and len(set(expected.values())) == 4
    assert read_published_outputs(release_dir) == read_published_outputs(rebuilt)
    for subdir in ("snapshot", "checkpoints"):
        assert load_json_documents(release_dir / subdir) == load_json_documents(
            rebuilt / subdir
        )
    updated_counts, rebuilt_counts = (
        vars(read_counts(spark, f"{root}/counts")).values()
        for root in (release_dir, rebuilt)
    )
    assert list(map(rows, updated_counts)) == list(map(rows, rebuilt_counts))

    assert all(
        get_published_file_stats(release_dir)[path] == stats_before[path]
        for path in expected
        if expected[path] == "kept"
    )
    assert listed(release_dir / "updates/1/ship") == {
        path for path in expected if expected[path] in ("added", "replaced")
    }
    assert listed(release_dir / "updates/1/withdraw") == {
        path for path in expected if expected[path] == "removed"
    }
    # Staged files that turn out to be unchanged remain in staging. January and the first species are never staged.
    unchanged_staged_files = {
        name
        for name in get_published_file_stats(release_dir / "updates/1")
        if name in expected
    }
    assert unchanged_staged_files == {"cells.json", "sst/2015-04.png"}

    stats_before, counts_stats_before = get_published_file_stats(
        release_dir
    ), get_file_stats(release_dir / "counts")
    rerun_actions = update(release_dir)
    assert rerun_actions == dict.fromkeys(read_published_outputs(rebuilt), "kept")
    assert all(
        get_published_file_stats(release_dir)[path] == stats_before[path]
        for path in rerun_actions
    )
    assert get_file_stats(release_dir / "counts") == counts_stats_before and not list(
        release_dir.glob("updates/2/*/*.png")
    )


def test_rerun_after_interruptions_completes_and_lists_each_file_once(
    released, rebuilt, update, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("stopped for the test")

    release_dir = shutil.copytree(released, tmp_path / "out")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(updates, "_stage_documents", raise_interrupted)
        update(release_dir)
    assert read_published_outputs(release_dir) == read_published_outputs(released)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "swap_entries", raise_interrupted)
        update(release_dir)
    assert read_published_outputs(release_dir) not in (
        read_published_outputs(released),
        read_published_outputs(rebuilt),
    )
    assert update(release_dir) == diff_outputs(
        read_published_outputs(released), read_published_outputs(rebuilt)
    )
    assert read_published_outputs(release_dir) == read_published_outputs(rebuilt)


def test_compares_files_by_content_when_digests_are_missing(spark, released, tmp_path):
    release_dir = shutil.copytree(
        released,
        tmp_path / "out",
        ignore=shutil.ignore_patterns("digests", "sst", "3.json"),
    )
    documents = load_json_documents(released / "published")
    (release_dir / "published/monthly/0.json").write_text(
        json.dumps(documents["monthly/0.json"], indent=1, sort_keys=True)
    )
    (release_dir / "published/footprints/1.json").write_text(
        '{"id": 1, "cel'
    )  # Intentionally truncated JSON
    (release_dir / "published/credits.json").write_text("{}")
    actions = dict(rows(updates.update_release(spark, str(release_dir))))
    assert {path: action for path, action in actions.items() if action != "kept"} == {
        "footprints/1.json": "replaced",
        "footprints/3.json": "added",
        "monthly/3.json": "added",
    }
    assert load_json_documents(release_dir / "published") == documents | {
        "credits.json": {}
    }


def test_update_requires_existing_release(update, tmp_path):
    with pytest.raises(MissingInputError, match="an earlier release"):
        update(tmp_path)
    assert get_file_stats(tmp_path) == {}


def test_update_query_matches_full_rebuild_from_updated_tables(
    spark, sample_dir, tmp_path
):
    result_rows = rows(
        releases.update_release(spark, sample_dir, f"{tmp_path}/updated")
    )
    with connect_duckdb(sample_dir) as connection:
        resynced = connection.sql(
            """
            SELECT * FROM occurrences ANTI JOIN occurrence_resyncs USING (dataset_id) UNION ALL
            SELECT * FROM occurrence_resyncs QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY dataset_id)"""
        )
        pq.write_table(resynced.to_arrow_table(), tmp_path / "dump.parquet")
    landing = Landing(spark, sample_dir, {"occurrences": f"{tmp_path}/dump.parquet"})
    rebuilt_outputs = read_published_outputs(
        run_build(landing, tmp_path / "rebuilt", size=1536)
    )
    assert read_published_outputs(tmp_path / "updated") == rebuilt_outputs
    assert {
        path for path, action, *_ in result_rows if action != "removed"
    } == rebuilt_outputs.keys()
    for path, _, *summary in result_rows:
        document = rebuilt_outputs.get(path)
        expected = [None] * 5
        if isinstance(document, dict) and "id" in document:
            species_entry = rebuilt_outputs["species.json"]["species"][document["id"]]
            cells = (
                sum(document["frames"].values(), [])
                if "frames" in document
                else document["cells"]
            )
            totals = sum(cell[-1] for cell in cells), sum(
                species_entry["year_counts"].values()
            )
            expected = [
                species_entry["aphia_id"],
                len(cells),
                *totals,
                species_entry["sst"]["mean"],
            ]
        assert summary == expected
