"""End-to-end CLI tests, from downloaded files to published documents. All data is synthetic."""

import json

import numpy as np
import pyarrow.parquet as pq
import pytest

from nichegrid.cli import STREAMS, main
from nichegrid.queries.directory import get_all_queries
from nichegrid.sources.grids import (
    explode_block_readings,
    decode_grid_files,
    decode_npz,
)
from tests.builders import (
    frame,
    npz,
    load_json_documents,
    make_record,
    rows,
    write_dump,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("nichegrid.cli.build_session", lambda: spark)


def test_pipeline_end_to_end(tmp_path, capsys):
    entry = {
        "taxonID": 1,
        "taxonRank": "Species",
        "taxonomicStatus": "accepted",
        "is_marine": True,
        "records": 5,
    }
    feature = {
        "properties": {"n": 9},
        "geometry": {"coordinates": [[[0, 0], [20, 0], [20, 40.5]]]},
    }
    sst_levels = np.float32([[[[11, 12], [13, 14]], [[1, 1], [1, 1]]]])
    downloads = {
        "checklist/taxon=Alphidae/skip=0/page.json": json.dumps(
            {"results": [entry]}, indent=1
        ).encode(),
        "density.json": json.dumps({"features": [feature]}).encode(),
        "daily/201501/t.20150101.nc": npz(lat=[20, -20], lon=[10, 350], sst=sst_levels),
        "daily/201502/t.20150201.nc": b"not a grid",
        "archives/north.npz": npz(
            months=["2012-01"], lats=[1.0], lons=[2.0], sst=[[[3.0]]]
        ),
    }
    for name, content in downloads.items():
        (tmp_path / "downloads" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "downloads" / name).write_bytes(content)
    (tmp_path / "downloads" / "taxon_quotas.csv").write_text(
        "priority,taxon,display_group,top_n\n0,Alphidae,seal,3\n"
    )
    write_dump(
        tmp_path / "landing" / "occurrences.parquet" / "a.parquet",
        [make_record(1), make_record(2)],
    )
    write_dump(tmp_path / "landing" / "occurrence_resyncs.parquet", [make_record(1)])
    input_arg = f"--input={tmp_path}/landing"
    output_arg = f"--output={tmp_path}/out"

    assert main(["publish", output_arg]) == 1
    assert "snapshot not found" in capsys.readouterr().err
    assert (
        main(
            [
                "land",
                f"--input={tmp_path}/downloads",
                f"--output={tmp_path}/landing",
                "--grids=npz",
            ]
        )
        == 0
    )
    undecodable = pq.read_table(tmp_path / "landing" / "undecodable_grids.parquet")
    assert undecodable["file_key"].to_pylist() == ["daily/201502/t.20150201.nc"]
    for job_args in (
        ["refresh", input_arg, "--as-of=2016-12-31"],
        ["tiles", "--width=8", "--height=8"],
        ["field", input_arg, "--as-of=2015-02-28", "--update"],
        *(
            ["stream", name, input_arg, "--as-of=2016-12-31", "--export"]
            for name in STREAMS
        ),
        ["query", "import_field_archives", input_arg],
        *([name, input_arg] for name in ("subset", "validate", "resync")),
        ["query", "read_checklist_pages", input_arg],
        ["query", "ingest_daily_grids", input_arg],
        ["query", "thermal_guilds", input_arg],
        ["resume-checkpoints"],
        ["audit"],
        ["expired", "--keep=0"],
        ["summary"],
    ):
        assert main([*job_args, output_arg]) == 0
    assert "months written: 0; skipped: 2015-02" in capsys.readouterr().out
    assert rows(pq.read_table(tmp_path / "out/streams/new-cells/result")) == [
        (1, "2017-01", 1, 1)
    ]
    documents = load_json_documents(tmp_path / "out" / "published")
    assert documents["species.json"]["species"][0]["series_sst"] == [11.0]
    assert documents["footprints/0.json"]["cells"] == [[10.0, 20.0, 2]]
    assert (documents["cells.json"]["cells"], documents["density.json"]["cells"]) == (
        [[10.0, 20.25]],
        [[0, 9, 11.0]],
    )
    assert sorted(path.name for path in (tmp_path / "out" / "sst").glob("*.png")) == [
        "2015-01.png",
        "mean.png",
    ]
    output_names = {path.name for path in (tmp_path / "out").glob("*_outputs/*")}
    assert output_names >= {
        "unreadable_archives",
        "unreadable_pages",
        "damaged_blocks",
        "centres",
    }
    assert pq.read_table(tmp_path / "out" / "audit")["verdict"].to_pylist() == [
        "ok",
        "ok",
    ]
    assert main(["update", input_arg, output_arg]) == 0
    assert load_json_documents(tmp_path / "out" / "published")["footprints/0.json"][
        "cells"
    ] == [[10.0, 20.0, 1]]

    for job_args in (
        ["archive-field", f"--archives={tmp_path}/downloads/archives/north.npz"],
        ["publish-snapshot", f"--snapshot={tmp_path}/out/snapshot"],
        ["tiles", "--width=8", "--height=8"],
        ["changes", f"--since={tmp_path}/out/published/species.json"],
    ):
        assert main([*job_args, f"--output={tmp_path}/again"]) == 0
    assert load_json_documents(tmp_path / "again" / "published")["species.json"][
        "species"
    ][0]["series_sst"] == [3.0]
    assert pq.read_table(tmp_path / "again" / "changes")["status"].to_pylist() == [
        "same"
    ]


def test_grid_files_are_split_into_blocks_without_data_loss(spark):
    sst = np.arange(35.0).reshape(5, 7)
    files_df = frame(
        spark,
        "file_key string, content binary",
        [("a.nc", npz(lat=range(5), lon=range(7), sst=sst))],
    )
    blocks_df = decode_grid_files(files_df, decode_npz, block_size=3)
    assert blocks_df.select("block_id").distinct().count() == 6
    assert rows(explode_block_readings(blocks_df).drop("pos")) == [
        (y, x, value) for (y, x), value in np.ndenumerate(sst)
    ]


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in get_all_queries().values())
