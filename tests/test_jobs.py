"""Tests for job outputs and for job behavior on reruns, interruptions and missing inputs."""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from nichegrid import storage
from nichegrid.errors import MissingInputError, StageFailedError
from nichegrid.operators import counts
from nichegrid.plans import cubes, intake
from nichegrid.plans.field import read_field, store_field, update_field
from nichegrid.plans.footprints import build_footprints, read_counts
from nichegrid.plans.layout import Layout
from nichegrid.plans.publish import build_catalog, publish
from nichegrid.plans.refresh import refresh, summarise
from nichegrid.plans.resync import FootprintStore
from nichegrid.plans.species import build_snapshot
from nichegrid.plans.subset import extract_subset, read_subset
from nichegrid.queries import inputs
from nichegrid.sinks.tables import KeyedTable
from nichegrid.sources.landing import SCHEMAS, Landing
from nichegrid.sources.occurrences import read_records
from nichegrid.sources.snapshot import read_snapshot
from tests.builders import (
    get_file_stats,
    frame,
    load_json_documents,
    make_record,
    rows,
    collect_stage_metrics,
    write_dump,
)
from tests.comparison import assert_matches_reference

AS_OF = date(2018, 12, 31)


def stop(*_, **__):
    raise InterruptedError("stopped for the test")


def get_stage_statuses(outcomes):
    return {outcome.stage: outcome.status for outcome in outcomes}


@pytest.fixture(scope="module")
def undisturbed(spark, awkward_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("refreshed")
    assert set(
        get_stage_statuses(
            refresh(Landing(spark, awkward_dir), str(output_dir), AS_OF)
        ).values()
    ) == {"ok"}
    return output_dir


def copy_folder(source_dir, target_dir, *excluded):
    shutil.copytree(
        source_dir,
        target_dir,
        ignore=lambda current_dir, _: (
            excluded if current_dir == str(source_dir) else ()
        ),
    )
    return target_dir


def test_refresh_writes_all_count_tables_and_stage_outcomes(
    spark, awkward_dir, undisturbed
):
    count_tables = read_counts(spark, Layout(str(undisturbed)).counts)
    for name, table in zip(
        ("build_footprints", "annual_counts", "monthly_cells"),
        vars(count_tables).values(),
    ):
        assert_matches_reference(name, awkward_dir, table.toArrow())
    outcomes = load_json_documents(undisturbed / "runs" / "1").values()
    assert len(outcomes) == 4 and all(outcome["seconds"] > 0 for outcome in outcomes)


def test_resume_recovers_failed_field_stage_without_dump(
    spark, awkward_dir, undisturbed, tmp_path
):
    store_field(
        *inputs.grids(spark, awkward_dir), f"{tmp_path}/field", date(2017, 12, 31)
    )
    stats_before = get_file_stats(tmp_path / "field")
    first_run = refresh(
        Landing(spark, awkward_dir, {"sst_blocks": f"{tmp_path}/nowhere"}),
        str(tmp_path),
        AS_OF,
    )
    assert get_stage_statuses(first_run) == {
        "snapshot": "ok",
        "footprints": "ok",
        "field": "failed",
        "publishing": "ok",
    }
    assert get_file_stats(tmp_path / "field") == stats_before
    assert (
        load_json_documents(tmp_path / "published")["species.json"]["months"][-1]
        == "2017-12"
    )

    landing_without_dump = Landing(
        spark, awkward_dir, {"occurrences": f"{tmp_path}/nowhere"}
    )
    resumed_run = refresh(landing_without_dump, str(tmp_path), AS_OF, resume=True)
    assert get_stage_statuses(resumed_run) == {
        "snapshot": "reused",
        "footprints": "reused",
        "field": "ok",
        "publishing": "ok",
    }
    for subdir in ("published", "snapshot", "checkpoints"):
        assert load_json_documents(tmp_path / subdir) == load_json_documents(
            undisturbed / subdir
        )


def test_snapshot_failure_skips_footprints_and_fails_publishing(
    spark, awkward_dir, tmp_path
):
    with pytest.raises(StageFailedError, match="snapshot not found"):
        refresh(
            Landing(spark, awkward_dir, {"checklist_pages": f"{tmp_path}/nowhere"}),
            str(tmp_path),
            AS_OF,
        )
    statuses = {
        outcome["stage"]: outcome["status"]
        for outcome in load_json_documents(tmp_path / "runs").values()
    }
    assert statuses == {
        "snapshot": "failed",
        "footprints": "skipped",
        "field": "ok",
        "publishing": "failed",
    }


def test_publish_without_checkpoints_leaves_no_monthly_files(
    spark, undisturbed, tmp_path
):
    output_dir = copy_folder(undisturbed, tmp_path / "copy", "checkpoints")
    publish(spark, str(output_dir), AS_OF)
    assert not (output_dir / "published" / "monthly").exists()
    entries = load_json_documents(output_dir / "published")["species.json"]["species"]
    assert entries and not any("has_monthly" in entry for entry in entries)
    assert summarise(spark, str(output_dir)).first().species_with_frames == 0


def test_publish_with_count_tables_does_not_parse_cells_from_json(
    spark, undisturbed, tmp_path
):
    output_dir = copy_folder(undisturbed, tmp_path / "copy", "published")
    for path in [
        *output_dir.glob("checkpoints/*.json"),
        *output_dir.glob("snapshot/species/*.json"),
    ]:
        path.write_text("spoilt on purpose, so that any read shows")
    publish(spark, str(output_dir), AS_OF)
    assert load_json_documents(output_dir / "published") == load_json_documents(
        undisturbed / "published"
    )


def test_publish_without_count_tables_falls_back_to_snapshot_cells(
    spark, undisturbed, tmp_path
):
    def load_non_monthly_documents(output_dir):
        return {
            path: body
            for path, body in load_json_documents(output_dir / "published").items()
            if "monthly/" not in path
        }

    output_dir = copy_folder(undisturbed, tmp_path / "copy", "counts")
    publish(spark, str(output_dir), AS_OF)
    assert load_non_monthly_documents(output_dir) == load_non_monthly_documents(
        undisturbed
    )


def test_publish_snapshot_without_cells_writes_only_base_files(
    spark, awkward_dir, undisturbed, tmp_path
):
    output_dir = copy_folder(undisturbed, tmp_path / "copy", "checkpoints", "counts")
    build_snapshot(Landing(spark, awkward_dir), str(output_dir), AS_OF)
    publish(spark, str(output_dir), AS_OF)
    documents = load_json_documents(output_dir / "published")
    assert (sorted(documents), documents["species.json"]["species"]) == (
        ["cells.json", "density.json", "species.json"],
        [],
    )


def test_builds_snapshot_from_dump_without_checklist_service(
    spark, awkward_dir, tmp_path
):
    offline_landing = Landing(
        spark,
        awkward_dir,
        dict.fromkeys(("checklist_pages", "density_features"), f"{tmp_path}/nowhere"),
    )
    build_snapshot(offline_landing, str(tmp_path), AS_OF, from_dump=True)
    snapshot = read_snapshot(spark, f"{tmp_path}/snapshot")
    species_df = snapshot.species.select(
        "aphia_id", "list_pos", "scientific_name", "display_group", "records_total"
    )
    assert_matches_reference("curate_from_dump", awkward_dir, species_df.toArrow())
    assert_matches_reference(
        "density_grid",
        awkward_dir,
        snapshot.density.select("lng", "lat", "n", "pos").toArrow(),
    )


def test_jobs_report_which_input_is_missing(spark, awkward_dir, undisturbed, tmp_path):
    layout = Layout(str(undisturbed))
    missing_path = f"{tmp_path}/nowhere"
    target = f"{tmp_path}/target"
    jobs_by_message = {
        "species list": lambda: build_footprints(
            spark, inputs.get_dump_path(spark, awkward_dir), missing_path, target
        ),
        "occurrence dump": lambda: build_footprints(
            spark, missing_path, layout.species, target
        ),
        "snapshot": lambda: build_catalog(
            spark, missing_path, layout.counts, layout.field, AS_OF, target
        ),
        "temperature field": lambda: build_catalog(
            spark, layout.snapshot, layout.counts, missing_path, AS_OF, target
        ),
        "no requested month": lambda: store_field(
            *inputs.grids(spark, awkward_dir), target, date(2001, 5, 1), "2001-01"
        ),
    }
    for message, run_job in jobs_by_message.items():
        with pytest.raises(MissingInputError, match=message):
            run_job()
    assert get_file_stats(tmp_path) == {}


def test_update_field_rewrites_only_changed_months_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    def make_grids(files):
        blocks = [
            (i, f"daily/2015{name}.nc", 0, [lat], [5], [sst])
            for i, (name, lat, sst) in enumerate(files)
        ]
        return frame(spark, "file_key string", [block[1:2] for block in blocks]), frame(
            spark, SCHEMAS["sst_blocks"], blocks
        )

    field_dir = tmp_path / "field"
    as_of = date(2015, 5, 31)
    report = store_field(
        *make_grids([("01/b", 10, 1), ("02/b", 10, 2), ("03/b", 10, 3)]),
        str(field_dir),
        as_of,
    )
    assert (report.written, report.skipped) == (
        ["2015-01", "2015-02", "2015-03"],
        ["2015-04", "2015-05"],
    )
    january_stats = get_file_stats(field_dir / "values" / "ym=2015-01")

    # Add an unsampled file to January and a sampled one to February, remove March's file, and extend the grid in April.
    updated_grids = make_grids(
        [
            ("01/b", 10, 1),
            ("01/c", 10, 9),
            ("02/a", 10, 7),
            ("02/b", 10, 2),
            ("04/a", -10, 4),
        ]
    )
    original_rename = storage.rename
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            storage,
            "rename",
            lambda *args: (stop if args[2].endswith("2015-03") else original_rename)(
                *args
            ),
        )
        update_field(*updated_grids, str(field_dir), as_of)
    assert update_field(*updated_grids, str(field_dir), as_of).written == [
        "2015-03",
        "2015-04",
    ]
    field = read_field(spark, str(field_dir))
    assert field.months == ("2015-01", "2015-02", "2015-04")
    assert rows(field.values.select("ym", "yi", "sst")) == [
        ("2015-01", 1, 1),
        ("2015-02", 1, 7),
        ("2015-04", 0, 4),
    ]
    assert get_file_stats(field_dir / "values" / "ym=2015-01") == january_stats
    stats_before_rerun = get_file_stats(field_dir)
    assert update_field(*updated_grids, str(field_dir), as_of).written == []
    assert get_file_stats(field_dir) == stats_before_rerun


def test_store_field_reads_blocks_once_and_update_skips_unchanged_partitions(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    block_rows = [
        (month, f"daily/20150{month}/a.nc", 0, [month], [5], [month])
        for month in (1, 2, 3)
    ]
    listing_df = frame(spark, "file_key string", [block[1:2] for block in block_rows])
    blocks_df = frame(spark, SCHEMAS["sst_blocks"], block_rows).mapInArrow(
        count_rows, SCHEMAS["sst_blocks"]
    )
    store_field(listing_df, blocks_df, f"{tmp_path}/field", date(2015, 2, 28))
    assert rows_read.value == len(block_rows)
    for path in tmp_path.glob("field/values/*/*.parquet"):
        path.write_text("spoilt on purpose, so that any read fails")
    assert update_field(
        listing_df, blocks_df, f"{tmp_path}/field", date(2015, 3, 31)
    ).written == ["2015-03"]
    assert read_field(spark, f"{tmp_path}/field").grid.shape == (3, 1)


def test_applying_a_delivery_is_idempotent_after_interruption(
    spark, tmp_path, monkeypatch
):
    def make_delivery(name, *records):
        return read_records(spark, write_dump(tmp_path / f"{name}.parquet", records))

    store = FootprintStore(spark, f"{tmp_path}/store")
    store.load(
        make_delivery(
            "dump",
            make_record(1, lng=1),
            make_record(2, lng=2),
            make_record(3, lng=2, dataset=2),
        )
    )
    redelivery_df = make_delivery(
        "again",
        make_record(1, lng=3, loaded="2019-02-01"),
        make_record(1, lng=4, loaded="2019-01-01"),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", stop)
        store.apply(redelivery_df)
    changes = rows(
        store.apply(redelivery_df).select("lng", "n_before", "n_after", "action")
    )
    assert changes == [(1, 1, 0, "delete"), (2, 2, 1, "update"), (3, 0, 1, "insert")]
    assert rows(store.apply(redelivery_df)) == []
    assert rows(store.read()) == [(1, 2, 20, 1), (1, 3, 20, 1)]
    store.apply(make_delivery("once more", make_record(1, lng=1, loaded="2019-03-01")))
    assert rows(store.read()) == [(1, 1, 20, 1), (1, 2, 20, 1)]


def test_subset_is_reused_only_if_complete_and_inputs_are_unchanged(spark, tmp_path):
    def extract(*taxa):
        species_df = frame(spark, "aphia_id bigint", [(taxon,) for taxon in taxa])
        return extract_subset(
            spark, f"{tmp_path}/dump", species_df, f"{tmp_path}/subset"
        )

    write_dump(
        tmp_path / "dump" / "a.parquet",
        [make_record(i, taxon) for i, taxon in enumerate([3, 1, 2, 3, 1])],
    )
    write_dump(tmp_path / "subset" / "unfinished.parquet", [make_record(9)])
    assert [extract(1, 3), extract(3, 1), extract(1, 2, 3)] == [True, False, True]
    (subset_file,) = (tmp_path / "subset").glob("*.parquet")
    assert pq.read_table(subset_file)["aphia_id"].to_pylist() == [1, 1, 2, 3, 3]
    write_dump(tmp_path / "dump" / "b.parquet", [make_record(7, 2)])
    assert [extract(1, 2, 3), extract(1, 2, 3)] == [True, False]
    footprints_df = counts.footprints(
        counts.sightings(read_subset(spark, f"{tmp_path}/subset"))
    )
    assert rows(footprints_df) == [(taxon, 10, 20, 2) for taxon in (1, 2, 3)]


def test_validation_writes_every_row_unchanged(spark, awkward_dir, tmp_path):
    path = inputs.get_dump_path(spark, awkward_dir)
    intake.validate_dump(spark, path, f"{tmp_path}/validated", AS_OF)
    dump_df = spark.read.parquet(path)
    validated_df = spark.read.parquet(f"{tmp_path}/validated")
    assert (
        validated_df.count() == dump_df.count()
        and validated_df.select(*dump_df.columns).exceptAll(dump_df).isEmpty()
    )
    quarantined_df = (
        spark.read.parquet(f"{tmp_path}/validated/quarantined=true")
        .select("verdict")
        .distinct()
    )
    assert rows(quarantined_df) == [("dropped",), ("no_position",), ("no_taxon",)]


def test_validation_writes_rows_without_buffering_in_memory(spark, tmp_path):
    path = write_dump(
        tmp_path / "dump.parquet",
        [make_record(key, dropped=key % 3 == 0) for key in range(30)],
    )
    stages = collect_stage_metrics(
        spark, lambda: intake.validate_dump(spark, path, f"{tmp_path}/validated", AS_OF)
    )
    assert sum(stage.outputRecords() for stage in stages) == 30
    assert sum(stage.peakExecutionMemory() for stage in stages) == 0


def test_validation_overwrites_both_partitions_even_with_empty_input(spark, tmp_path):
    runs = [
        ([make_record(1, lng=None)], [(1, "no_position", True, 1)]),
        ([make_record(1)] * 2, [(1, "ok", False, 2)]),
        ([], []),
    ]
    for run_index, (records, expected) in enumerate(runs):
        path = write_dump(tmp_path / f"{run_index}.parquet", records)
        assert (
            rows(intake.validate_dump(spark, path, f"{tmp_path}/validated", AS_OF))
            == expected
        )
        assert (tmp_path / "validated" / "_SUCCESS").exists()


def test_malformed_pages_and_corrupt_blocks_are_quarantined(spark, tmp_path):
    pages = [
        (1, "A", 0, '{"results": [{"taxonID": 4}]}'),
        (2, "A", 0, '{"results": [{"taxonID": 5}'),
        (3, "A", 1, None),
    ]
    entries_df = intake.import_checklist(
        frame(spark, SCHEMAS["checklist_pages"], pages), str(tmp_path)
    )
    assert rows(entries_df.select("aphia_id")) == [(4,)]
    assert rows(pq.read_table(tmp_path / "unreadable_pages")) == [
        (2, "A", 0),
        (3, "A", 1),
    ]

    key = "daily/201502/t.20150203.nc"
    blocks_df = frame(
        spark,
        SCHEMAS["sst_blocks"],
        [(1, key, 0, [1], [2, 3], [4]), (2, key, 0, [1], [2], [4])],
    )
    intake.ingest_daily_grids(
        frame(spark, "file_key string", [(key,)]), blocks_df, str(tmp_path)
    )
    assert rows(pq.read_table(tmp_path / "damaged_blocks")) == [(1, key, 2, 1)]
    assert pq.read_table(tmp_path / "readings" / "ym=2015-02")[
        "block_id"
    ].to_pylist() == [2]


def test_json_field_type_mismatch_does_not_reject_page(spark, tmp_path):
    results = '{"taxonID": 9007199254740993, "is_marine": 1, "records": 12.0}, {"is_marine": 0, "records": []}'
    pages_df = frame(
        spark, SCHEMAS["checklist_pages"], [(1, "A", 0, f'{{"results": [{results}]}}')]
    )
    entries_df = intake.import_checklist(pages_df, str(tmp_path)).select(
        "pos", "aphia_id", "is_marine", "records"
    )
    assert rows(entries_df) == [(0, 2**53 + 1, True, 12), (1, None, False, None)]


def test_dictionary_encoded_footprints_round_trip(spark, awkward_dir, tmp_path):
    footprints_df = counts.footprints(inputs.sightings(spark, awkward_dir))
    tables = cubes.write_encoded_footprints(footprints_df, str(tmp_path))
    assert rows(
        tables["footprints"]
        .join(tables["dictionary"], "cell_id")
        .select(*footprints_df.columns)
    ) == rows(footprints_df)


def test_new_batch_cube_is_merged_with_existing_cubes(spark, tmp_path):
    for year in (2016, 2017, 2017):
        path = write_dump(
            tmp_path / f"{year}.parquet",
            [make_record(1, seen=(None, "7", None), loaded=f"{year}-12-31T23:00")],
        )
        cubes.write_batch_cubes(read_records(spark, path), f"{tmp_path}/cubes")
    assert rows(
        cubes.merge_batch_cubes(spark, f"{tmp_path}/cubes", f"{tmp_path}/merged")
    ) == [(1, 10, 20, None, 7, 2, 2)]
