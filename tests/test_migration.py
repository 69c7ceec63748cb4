"""Tests for migrating a single-machine data folder. All test data is synthetic."""

import json
import math
import shutil
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from nichegrid.cli import main
from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.plans.field import read_field
from nichegrid.plans.footprints import read_counts
from nichegrid.plans.migration import DataFolder, MigrationReport, migrate_data_folder
from nichegrid.plans.publish import publish
from nichegrid.plans.tiles import render_tiles
from nichegrid.plans.updates import update_release
from nichegrid.sources.landing import SCHEMAS
from nichegrid.sources.occurrences import read_records
from tests.builders import (
    get_file_stats,
    frame,
    npz,
    load_json_documents,
    make_record,
    rows,
    write_dump,
)

SNAPSHOT = {
    "generated": "2016-12-31",
    "notes": [[1, 2], "a member that no job knows"],
    "species": [
        {
            "aphia_id": 7,
            "records_total": 9,
            "cells": [[10, 0, 3], [10, 2, 1]],
            "year_counts": {"2015": 3, "9999": 1},
        },
        {
            "aphia_id": 8,
            "scientific_name": ' Café "ficta" ',
            "records_total": 5,
            "cells": [],
            "year_counts": {},
        },
    ],
    "density": [[10.2, 0.4, 5], [10.2, 0.4, 2]],
}


def checkpoint(aphia_id=7, complete=True, **frames):
    return json.dumps(
        {
            "aphia_id": aphia_id,
            "complete": complete,
            "history": [[2018, 1], "done"],
            "frames": frames,
        }
    )


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("data folder")
    (source_dir / "listed.json").write_text(json.dumps(SNAPSHOT, indent=1))
    sst = np.float32([[[9.1, math.nan], [5, 6]], [[math.nan] * 2] * 2])
    np.savez_compressed(
        source_dir / "sea.npz",
        months=["2015-01", "2015-02"],
        lats=[2, 0],
        lons=[10, 11],
        sst=sst,
    )
    sample_frames = {"2015-01": [[1, 1, 1]]}
    checkpoints = {
        "7.json": checkpoint(**sample_frames),
        "7_copy.json": checkpoint(
            **{"2015-01": [[10, 0, 2], [10, 0, 1], None], "9999-03": [[10, 2, 1]]}
        ),
        "7_none.json": checkpoint(),
        "9.json": checkpoint(9, **sample_frames),
        # Intentionally incomplete checkpoints.
        "7_part.json": checkpoint(complete=False, **sample_frames),
        "8.json": checkpoint(8, **sample_frames)[:-1],
        "8_blank.json": "",
        "8.json.tmp": checkpoint(8, **sample_frames),
    }
    for name in ("frames", "downloads"):
        (source_dir / name).mkdir()
    for name, body in checkpoints.items():
        (source_dir / "frames" / name).write_text(body)
    return source_dir


@pytest.fixture(scope="module")
def migrated(spark, source, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("migrated")
    stats_before = get_file_stats(source)
    assert migrate_data_folder(spark, str(source), str(output_dir)) == MigrationReport(
        2, ["2015-01", "2015-02"], 7
    )
    assert get_file_stats(source) == stats_before
    return output_dir


def test_migration_rebuilds_tables_and_records_checkpoint_skip_reasons(spark, migrated):
    species = pq.read_table(
        migrated / "species",
        columns=["list_pos", "aphia_id", "scientific_name", "records_total"],
    )
    assert rows(species) == [(0, 7, None, 9), (1, 8, ' Café "ficta" ', 5)]
    assert rows(pq.read_table(migrated / "density")) == [
        (0, 10.2, 0.4, 5),
        (1, 10.2, 0.4, 2),
    ]
    assert list(map(rows, vars(read_counts(spark, f"{migrated}/counts")).values())) == [
        [(7, 10, 0, 3), (7, 10, 2, 1)],
        [(7, 2015, 3), (7, 9999, 1)],
        [(7, "2015-01", 10, 0, 3), (7, "9999-03", 10, 2, 1)],
    ]
    temperatures = [
        sst for *_, sst in rows(read_field(spark, f"{migrated}/field").dense())
    ]
    assert temperatures == [5, 6, float(np.float32(9.1)), *[None] * 5]
    assert dict(rows(pq.read_table(migrated / "skipped_checkpoints"))) == {
        "7.json": "superseded",
        "7_none.json": "empty",
        "7_part.json": "incomplete",
        "8.json": "unreadable",
        "8_blank.json": "unreadable",
        "8.json.tmp": "stray",
        "9.json": "unlisted",
    }


def test_migrated_output_can_be_published_rendered_and_updated_with_new_grids(
    spark, migrated, tmp_path
):
    output_dir = shutil.copytree(migrated, tmp_path / "out")
    publish(spark, str(output_dir), date(2016, 12, 31))
    render_tiles(spark, f"{output_dir}/field", f"{output_dir}/sst", width=4, height=4)
    documents = load_json_documents(output_dir / "published")
    assert documents["species.json"]["species"][0]["series_sst"] == [6.0, None]
    assert documents["monthly/0.json"]["frames"] == {
        "2015-01": [[0, 3]],
        "9999-03": [[1, 1]],
    }

    blocks_df = frame(
        spark,
        SCHEMAS["sst_blocks"],
        [(0, "daily/201503/a.nc", 0, [0, 2], [10, 11], [20, 20, 24, 24])],
    )
    actions_by_path = dict(
        rows(
            update_release(
                spark, str(output_dir), grids=(blocks_df.select("file_key"), blocks_df)
            )
        )
    )
    assert {
        path: action for path, action in actions_by_path.items() if action != "kept"
    } == {
        "sst/2015-03.png": "added",
        **dict.fromkeys(
            ["species.json", "density.json", "sst/field.json", "sst/mean.png"],
            "replaced",
        ),
    }
    assert load_json_documents(output_dir / "published")["species.json"]["species"][0][
        "series_sst"
    ] == [6.0, None, 21.0]
    with pytest.raises(MissingInputError, match="share of the counts"):
        update_release(
            spark,
            str(output_dir),
            read_records(
                spark, write_dump(tmp_path / "again.parquet", [make_record(1)])
            ),
        )


def test_migration_without_checkpoints_overwrites_existing_tables(
    spark, source, migrated, tmp_path, monkeypatch
):
    output_dir = shutil.copytree(migrated, tmp_path / "out")
    source_without_checkpoints = shutil.copytree(
        source, tmp_path / "data", ignore=shutil.ignore_patterns("frames")
    )
    monkeypatch.setattr("nichegrid.cli.build_session", lambda: spark)
    assert (
        main(
            [
                "migrate",
                f"--data={source_without_checkpoints}",
                f"--output={output_dir}",
            ]
        )
        == 0
    )
    assert (
        read_counts(spark, f"{output_dir}/counts").monthly_cells.isEmpty()
        and not (output_dir / "checkpoints").exists()
    )


def test_unreadable_snapshot_or_archive_leaves_output_unchanged(
    spark, source, migrated, tmp_path
):
    class PicklePayload:
        """Test payload that creates a marker file if it is unpickled."""

        def __reduce__(self):
            return open, (str(tmp_path / "tripped"), "w")

    # Intentionally invalid input files.
    (tmp_path / "cut.json").write_text(json.dumps(SNAPSHOT)[:-1])
    (tmp_path / "trailing.json").write_text(json.dumps(SNAPSHOT) + "]")
    (tmp_path / "pickled.npz").write_bytes(
        npz(months=["2015-01"], lats=[0], lons=[0], sst=[[[PicklePayload()]]])
    )
    stats_before = get_file_stats(migrated)
    for input_name, filename, error_type, message in [
        ("snapshot", "cut.json", SchemaError, "snapshot .* is unreadable"),
        ("snapshot", "trailing.json", SchemaError, "snapshot .* is unreadable"),
        ("archive", "absent.npz", MissingInputError, "temperature archive not found"),
        (
            "archive",
            "pickled.npz",
            MissingInputError,
            "no archive holds a readable grid .*object values",
        ),
    ]:
        with pytest.raises(error_type, match=message):
            migrate_data_folder(
                spark,
                DataFolder.at(
                    spark, str(source), **{input_name: f"{tmp_path}/{filename}"}
                ),
                str(migrated),
            )
    assert (
        get_file_stats(migrated) == stats_before and not (tmp_path / "tripped").exists()
    )
    with pytest.raises(SchemaError, match="name the species snapshot"):
        DataFolder.at(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="species snapshot not found"):
        DataFolder.at(spark, f"{source}/downloads")
    with pytest.raises(SchemaError, match="another output folder"):
        migrate_data_folder(spark, str(source), str(source))
