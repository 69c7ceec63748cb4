"""Tests for snapshot, checkpoint and published JSON documents, as a client would parse them."""

import itertools
import json
import math
import os
import shutil
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.operators.catalog import published_species, species_catalog
from nichegrid.plans.checkpoints import resume_checkpoints
from nichegrid.plans.footprints import CountTables, enrich_snapshot
from nichegrid.plans.publish import read_checkpointed_frames
from nichegrid.plans.species import SPECIES_SCHEMA
from nichegrid.queries.directory import get_all_queries
from nichegrid.sinks import published
from nichegrid.sinks.checkpoints import overwrite_checkpoints
from nichegrid.sinks.documents import (
    build_array_section,
    build_keyed_array_section,
    text,
    write_documents,
)
from nichegrid.sinks.snapshot import write_snapshot
from nichegrid.sources.checkpoints import (
    explode_checkpoint_frames,
    parse_complete_checkpoints,
    frame_cells,
    read_checkpoint_files,
)
from nichegrid.sources.snapshot import read_snapshot
from tests.builders import (
    FOOTPRINT_SCHEMA,
    MONTHLY_SCHEMA,
    make_field,
    get_file_stats,
    frame,
    load_json_documents,
    rows,
    force_many_partitions,
)
from tests.comparison import assert_matches_reference

NAME = ' Café "ficta" [,{\U0001f40b'
TAXONOMY = {"phylum": "P", "class": None, "order": "O", "family": None}
DENSITY_SCHEMA = "pos bigint, lng double, lat double, n bigint"

# Enough cells to produce a file larger than 4 MiB.
LARGE_ROW_COUNT = 300_000


@pytest.fixture
def species(spark):
    species_rows = [
        (100, NAME, "seal", 90),
        (300, "Nulla", "fish", 50),
        (200, None, "shark", 8),
        (400, "Vetus", "fish", 8),
    ]
    return frame(
        spark,
        SPECIES_SCHEMA,
        [(pos, row[0], *row, TAXONOMY) for pos, row in enumerate(species_rows)],
    )


@pytest.fixture
def counted(spark):
    return CountTables(
        frame(
            spark,
            FOOTPRINT_SCHEMA,
            [
                (100, -6.0, 53.5, 40),
                (100, -6.1, 53.5, 10),
                (200, 12.3, -40.0, 7),
                (400, -6.0, 53.5, 1),
            ],
        ),
        frame(
            spark,
            "aphia_id bigint, year int, n bigint",
            [(100, 2015, 30), (100, 2016, 20), (200, 9999, 7)],
        ),
        frame(
            spark,
            MONTHLY_SCHEMA,
            [
                (100, "2015-01", -6.0, 53.5, 12),
                (100, "2016-07", -6.0, 53.5, 8),
                (200, "9999-03", 12.3, -40.0, 7),
            ],
        ),
    )


def assert_same_json(actual, expected):
    """Assert that both values serialize to the same JSON, which distinguishes 40 from 40.0."""
    assert json.dumps(actual, sort_keys=True) == json.dumps(expected, sort_keys=True)


def test_document_written_across_partitions_and_batches_is_complete(spark, tmp_path):
    sizes = {"large.json": 400, "empty.json": 0, "deep/one.json": 1} | {
        f"{size}.json": size for size in range(2, 9)
    }
    files_df = frame(spark, "path string", [(path,) for path in sizes])
    item_rows = [
        (path, i, f"k{i % 40}") for path, size in sizes.items() for i in range(size)
    ]
    items_df = frame(spark, "path string, i int, key string", item_rows)
    value_col = F.col("i").cast("string")
    sections = [
        text(files_df, '{"all":['),
        build_array_section(items_df, value_col, ["-i"]),
        text(files_df, '],"by":{'),
    ]
    with force_many_partitions(spark):
        write_documents(
            f"{tmp_path}/out",
            [
                *sections,
                build_keyed_array_section(items_df, "key", value_col, ["i"]),
                text(files_df, "}}"),
            ],
        )
    assert load_json_documents(tmp_path / "out") == {
        path: {
            "all": [*reversed(range(size))],
            "by": {f"k{i}": [*range(i, size, 40)] for i in range(min(size, 40))},
        }
        for path, size in sizes.items()
    }
    assert len(get_file_stats(tmp_path)) == len(sizes)


def test_enrich_snapshot_preserves_existing_fields_and_is_idempotent(
    spark, tmp_path, species, counted
):
    folder = f"{tmp_path}/snapshot"
    with pytest.raises(MissingInputError, match="snapshot"):
        enrich_snapshot(spark, folder, counted)
    write_snapshot(
        folder,
        species,
        frame(spark, DENSITY_SCHEMA, [(1, 0.5, 2.0, 3), (0, 5.625, 1.0, 9)]),
        {"generated": "2018-12-31"},
    )
    snapshot_doc = load_json_documents(folder)["snapshot.json"]
    assert_same_json(snapshot_doc["density"], [[5.625, 1.0, 9], [0.5, 2.0, 3]])
    first_species = {
        "taxon_id": 100,
        "aphia_id": 100,
        "scientific_name": NAME,
        "group": "seal",
        "records_total": 90,
    }
    assert_same_json(snapshot_doc["species"][0], first_species | {"taxonomy": TAXONOMY})

    enrich_snapshot(spark, folder, counted)
    enriched_docs = load_json_documents(folder)
    assert (
        enriched_docs["snapshot.json"].items()
        >= (snapshot_doc | {"start_year": 2015, "grid_precision": "0.1deg"}).items()
    )
    added_fields = {
        "cells": [[-6.1, 53.5, 10], [-6.0, 53.5, 40]],
        "year_counts": {"2015": 30, "2016": 20},
    }
    assert_same_json(
        enriched_docs["species/0.json"], snapshot_doc["species"][0] | added_fields
    )
    assert_same_json(
        enriched_docs["species/1.json"],
        snapshot_doc["species"][1] | {"cells": [], "year_counts": {}},
    )
    enrich_snapshot(spark, folder, counted)
    assert load_json_documents(folder) == enriched_docs


@pytest.fixture
def enriched(spark, tmp_path, species, counted):
    folder = tmp_path / "snapshot"
    write_snapshot(
        str(folder),
        species,
        frame(spark, DENSITY_SCHEMA, []),
        {"generated": "2018-12-31"},
    )
    enrich_snapshot(spark, str(folder), counted)
    return folder


def read_snapshot_counts(spark, folder):
    """Return a snapshot's cells, its year counts, and whether they were read from its Parquet copy."""
    tables = read_snapshot(spark, str(folder)).count_tables()
    return [
        *map(rows, tables),
        any(path.endswith(".parquet") for path in tables[0].inputFiles()),
    ]


def test_reads_cells_from_parquet_copy_unless_missing_or_stale(
    spark, tmp_path, enriched, counted
):
    expected = [rows(counted.footprints), rows(counted.annual_counts)]
    assert read_snapshot_counts(spark, enriched) == [*expected, True]
    json_only_dir = shutil.copytree(
        enriched, tmp_path / "bare", ignore=shutil.ignore_patterns("tables")
    )
    assert read_snapshot_counts(spark, json_only_dir) == [*expected, False]
    species_file = enriched / "species" / "0.json"
    species_file.write_text(species_file.read_text().replace(",40]", ",41]"))
    cells, _, from_parquet = read_snapshot_counts(spark, enriched)
    assert (100, -6.0, 53.5, 41) in cells and not from_parquet


def test_parquet_copy_staleness_depends_on_json_content_not_mtime(spark, enriched):
    species_file = enriched / "species" / "0.json"
    original_json = species_file.read_text()
    species_file.write_text(original_json.replace(",40]", ",39]"))
    os.utime(species_file, (0, 0))  # simulate a restore from backup
    cells, _, from_parquet = read_snapshot_counts(spark, enriched)
    assert (100, -6.0, 53.5, 39) in cells and not from_parquet
    species_file.write_text(original_json)
    cells, _, from_parquet = read_snapshot_counts(spark, enriched)
    assert (100, -6.0, 53.5, 40) in cells and from_parquet


def test_falls_back_to_json_when_parquet_files_are_missing(
    spark, tmp_path, enriched, counted
):
    partial_dir = shutil.copytree(
        enriched, tmp_path / "partial", ignore=shutil.ignore_patterns("*.parquet")
    )
    assert read_snapshot_counts(spark, partial_dir) == [
        rows(counted.footprints),
        rows(counted.annual_counts),
        False,
    ]


def test_missing_or_empty_species_file_raises(spark, tmp_path, enriched):
    partial_dir = shutil.copytree(
        enriched, tmp_path / "partial", ignore=shutil.ignore_patterns("2.json")
    )
    (enriched / "species" / "2.json").write_text("")  # intentionally truncated
    for folder in (partial_dir, enriched):
        with pytest.raises(SchemaError, match="species/2.json"):
            read_snapshot_counts(spark, folder)


def test_reads_single_file_snapshot_with_defaults(spark, tmp_path):
    entry = {"aphia_id": 5, "cells": [[1.5, 2, 3]], "year_counts": {"2016": 3}}
    (tmp_path / "snapshot.json").write_text(json.dumps({"species": [entry]}, indent=1))
    snapshot = read_snapshot(spark, str(tmp_path))
    assert (snapshot.start_year, snapshot.grid_precision, rows(snapshot.density)) == (
        2015,
        3,
        [],
    )
    assert (rows(snapshot.footprints()), rows(snapshot.annual_counts())) == (
        [(5, 0, 1.5, 2, 3)],
        [(5, 2016, 3)],
    )


def test_overwrite_checkpoints_replaces_all_existing_files(
    spark, tmp_path, species, counted
):
    folder = tmp_path / "checkpoints"
    assert (
        rows(
            explode_checkpoint_frames(
                parse_complete_checkpoints(read_checkpoint_files(spark, str(folder)))
            )
        )
        == []
    )
    folder.mkdir()
    (folder / "999.json").write_text("{}")
    overwrite_checkpoints(str(folder), counted.monthly_cells, species)
    documents = load_json_documents(folder)
    assert sorted(get_file_stats(folder)) == ["100.json", "200.json"]
    assert_same_json(
        documents["100.json"]["frames"],
        {"2015-01": [[-6.0, 53.5, 12]], "2016-07": [[-6.0, 53.5, 8]]},
    )
    metadata = {
        "taxon_id": 200,
        "aphia_id": 200,
        "scientific_name": None,
        "group": "shark",
        "start_year": 2015,
    }
    other_fields = {
        "grid_precision": "0.1deg",
        "complete": True,
        "frames": {"9999-03": [[12.3, -40.0, 7]]},
    }
    assert_same_json(documents["200.json"], metadata | other_fields)


def test_duplicate_species_checkpoints_resolve_to_last_non_empty_one(spark, tmp_path):
    for name, frames in {
        "7": {"2015-01": [[1, 1, 1]]},
        "7_b": {"2016-01": [[2.00001, 2, 5]]},
        "7_c": {},
    }.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"aphia_id": 7, "complete": True, "frames": frames})
        )
    assert rows(read_checkpointed_frames(spark, str(tmp_path))) == [
        (7, "2016-01", 2, 2, 5, 0, 0)
    ]


def test_checkpoint_is_parsed_regardless_of_aphia_id_type(spark, tmp_path):
    raw_ids = [2**63 - 1, 7.0, "7", None, "unknown", [7]]
    for i, aphia_id in enumerate(raw_ids):
        document = {
            "aphia_id": aphia_id,
            "group": 3,
            "complete": True,
            "frames": {"2015-01": [[1, 1, 1]]},
        }
        (tmp_path / f"{i}.json").write_text(json.dumps(document))
    actual = rows(
        parse_complete_checkpoints(read_checkpoint_files(spark, str(tmp_path))).select(
            "file_name", "aphia_id"
        )
    )
    assert [aphia_id for _, aphia_id in actual] == [2**63 - 1, 7, 7, None, None, None]


def test_parses_any_json_formatting_and_skips_malformed_files(spark, tmp_path):
    frames = {
        "2016-02": [[i / 10, -1e-7, i] for i in range(40)],
        "2015-01": [],
        "2015-03": [[0, 0, 1], [0, 0, 1]],
    }
    document = {
        "scientific_name": 'é \\"[[1,2,3],[4]]',
        "years": [1, 2],
        "frames": frames,
        "aphia_id": 7,
        "complete": True,
    }
    valid_bodies = {
        "plain": json.dumps(document),
        "indented": json.dumps(document, indent=2, ensure_ascii=False),
    }
    # Intentionally corrupted.
    malformed_bodies = {
        "cut": valid_bodies["plain"][:-1],
        "garbled": valid_bodies["plain"].replace("[2.0,", "[2.0#"),
        "short": '{"frames": {',
    }
    for name, body in (valid_bodies | malformed_bodies).items():
        (tmp_path / f"{name}.json").write_text(body, encoding="utf-8")
    checkpoints_df = parse_complete_checkpoints(
        read_checkpoint_files(spark, str(tmp_path))
    )
    cells_df = frame_cells(explode_checkpoint_frames(checkpoints_df)).drop(
        "display_group", "frame_no"
    )
    assert rows(cells_df) == sorted(
        (f"{name}.json", 7, document["scientific_name"], ym, pos, *cell)
        for name in valid_bodies
        for ym in frames
        for pos, cell in enumerate(frames[ym])
    )


@pytest.mark.parametrize("n_cells", [10, LARGE_ROW_COUNT])
def test_extra_fields_and_null_cells_are_tolerated_at_any_file_size(
    spark, tmp_path, species, n_cells
):
    folder = tmp_path / "checkpoints"
    cells = [[i / 10, -12.5, 1] for i in range(n_cells)]
    variants = [{}, {"history": [[2018, 1], "done"]}]
    variants += [
        {"frames": {"2015-01": [*cells[:5], invalid_cell, *cells[5:]]}}
        for invalid_cell in (None, "unknown")
    ]
    folder.mkdir()
    for aphia_id, variant in enumerate(variants):
        document = {
            "aphia_id": aphia_id,
            "grid_precision": "0.1deg",
            "complete": True,
            "frames": {"2015-01": cells},
        }
        assert (
            (folder / f"{aphia_id}.json").write_text(json.dumps(document | variant))
            > 4 << 20
        ) == (n_cells == LARGE_ROW_COUNT)
    totals_df = (
        read_checkpointed_frames(spark, str(folder))
        .groupBy("aphia_id")
        .agg(F.count("*"), F.sum("n"))
    )
    assert rows(totals_df) == [
        (aphia_id, n_cells + (aphia_id >= 2), n_cells) for aphia_id in range(4)
    ]
    monthly_df = frame(
        spark, MONTHLY_SCHEMA, [(aphia_id, "2015-01", 0, 0, 1) for aphia_id in range(4)]
    )
    assert [
        action
        for _, action in rows(resume_checkpoints(str(folder), monthly_df, species))
    ] == ["kept"] * 4


def test_frames_from_one_large_file_are_spread_across_partitions(spark, tmp_path):
    frames = {f"{year}-01": [[1, 1, 1]] * 50 for year in range(1900, 2000)}
    (tmp_path / "7.json").write_text(
        json.dumps({"aphia_id": 7, "complete": True, "frames": frames})
    )
    partition_ids_df = read_checkpointed_frames(spark, str(tmp_path)).select(
        F.spark_partition_id().alias("task")
    )
    partition_sizes_df = partition_ids_df.groupBy("task").count()
    assert len(rows(partition_sizes_df)) == 4 and all(
        size < 2_000 for _, size in rows(partition_sizes_df)
    )


@pytest.mark.parametrize("n_cells", [60, LARGE_ROW_COUNT])
def test_one_malformed_tuple_invalidates_checkpoint_at_any_file_size(
    spark, tmp_path, species, n_cells
):
    corruptions = list(
        itertools.product(["[1.0,,3]", "[1.2.3,4,5]"], [0, n_cells // 2, n_cells - 1])
    )
    (folder := tmp_path / "checkpoints").mkdir()
    for aphia_id, (bad_tuple, position) in enumerate(
        [("[0, 0, 1]", 0), *corruptions]
    ):  # intentionally corrupt all but the first
        cells = ", ".join(
            bad_tuple if i == position else f"[{i}, 0, 1]" for i in range(n_cells)
        )
        header = f'"aphia_id": {aphia_id}, "grid_precision": "0.1deg", "complete": true'
        (folder / f"{aphia_id}.json").write_text(
            f'{{{header}, "frames": {{"2015-01": [{cells}]}}}}'
        )
    assert rows(
        read_checkpointed_frames(spark, str(folder)).groupBy("aphia_id").count()
    ) == [(0, n_cells)]
    monthly_df = frame(
        spark, MONTHLY_SCHEMA, [(aphia_id, "2015-01", 0, 0, 1) for aphia_id in range(7)]
    )
    actions = rows(resume_checkpoints(str(folder), monthly_df, species))
    assert [action for _, action in actions] == ["kept", *["rebuilt"] * 6]


def test_files_are_assembled_in_parallel_despite_aqe_partition_coalescing(
    spark, tmp_path, monkeypatch
):
    def write_partition_id(sink, path, _):
        with sink.create(path) as stream:
            stream.write(str(TaskContext.get().partitionId()).encode())

    assert spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled") == "true"
    monkeypatch.setattr("nichegrid.sinks.documents._join_parts", write_partition_id)
    write_documents(
        f"{tmp_path}/out",
        [text(spark.range(300).selectExpr("concat(id, '.json') AS path"), "{}")],
    )
    files_per_task = Counter(load_json_documents(tmp_path / "out").values())
    assert len(files_per_task) == 4 and max(files_per_task.values()) < 100


@pytest.mark.parametrize(
    "name",
    [
        "enrich_snapshot",
        "export_footprints",
        "export_monthly_frames",
        "write_monthly_checkpoints",
        "resume_monthly_checkpoints",
    ],
)
def test_round_trip_results_are_independent_of_partitioning(spark, awkward_dir, name):
    with force_many_partitions(spark):
        assert_matches_reference(
            name, awkward_dir, get_all_queries()[name](spark, awkward_dir).toArrow()
        )


def test_resume_writes_only_missing_or_corrupt_checkpoints(
    spark, tmp_path, species, counted
):
    folder = tmp_path / "checkpoints"
    overwrite_checkpoints(str(folder), counted.monthly_cells, species)
    original_docs = load_json_documents(folder)
    original_stat = get_file_stats(folder)["100.json"]
    for name, body in {
        "200.json": '{"aphia_id": 200, "comp',
        "200.json.tmp": "",
    }.items():  # intentionally truncated
        (folder / name).write_text(body)
    actions = rows(resume_checkpoints(str(folder), counted.monthly_cells, species))
    assert actions == [
        ("100.json", "kept"),
        ("200.json", "rebuilt"),
        ("200.json.tmp", "removed"),
    ]
    file_stats = get_file_stats(folder)
    assert (load_json_documents(folder), file_stats.keys(), file_stats["100.json"]) == (
        original_docs,
        original_docs.keys(),
        original_stat,
    )
    assert sorted(
        path.name for path in (tmp_path / "_replaced").glob("*/checkpoints/*")
    ) == ["200.json", "200.json.tmp"]
    assert {
        action
        for _, action in rows(
            resume_checkpoints(str(folder), counted.monthly_cells, species)
        )
    } == {"kept"}
    assert get_file_stats(folder) == file_stats


def test_published_documents(spark, tmp_path, species, counted):
    output_dir = tmp_path / "published"
    field = make_field(
        spark,
        ["2015-01", "2015-03"],
        [-40, 50],
        [0],
        [[[math.nan], [0.35]], [[math.nan], [math.nan]]],
    )
    published_df = published_species(species, counted.footprints)
    years = range(2015, 2019)
    for stale_dir in ("footprints", "monthly"):
        (output_dir / stale_dir).mkdir(parents=True)
        (output_dir / stale_dir / "9.json").write_text("{}")
    catalog_df = species_catalog(published_df, *vars(counted).values(), field, years)
    published.export_catalog(
        str(output_dir),
        catalog_df,
        counted.footprints,
        "2018-12-31",
        field.months,
        years,
    )
    published.export_footprints(str(output_dir), published_df, counted.footprints)
    published.export_monthly_frames(
        str(output_dir), published_df, counted.monthly_cells
    )
    density_df = frame(
        spark,
        DENSITY_SCHEMA,
        [(0, -6.0, 53.5, 7), (1, -8.0, -54.5, 2), (2, -6.00001, 53.50001, 1)],
    )
    published.export_density(str(output_dir), density_df, field)

    documents = load_json_documents(output_dir)
    catalog_doc = documents.pop("species.json")
    with_sst, without_sst, undated = catalog_doc.pop("species")
    assert catalog_doc.pop("sources").keys() == {"sightings", "sst"}
    groups = ["cetacean", "shark", "seal", "fish", "seabird", "other"]
    assert_same_json(
        catalog_doc,
        {
            "generated": "2018-12-31",
            "months": field.months,
            "years": [*years],
            "cell_universe": 3,
            "groups": groups,
        },
    )
    assert_same_json(
        with_sst,
        {
            "id": 0,
            "aphia_id": 100,
            "scientific_name": NAME,
            "common_name": None,
            "group": "seal",
            "taxonomy": TAXONOMY,
        }
        | {
            "sighting_count": 90,
            "cell_count": 2,
            "first_year": 2015,
            "last_year": 2016,
            "has_monthly": True,
        }
        | {
            "sst": {"mean": 0.3, "p10": 0.3, "p90": 0.3, "amp": 0.0},
            "series_sst": [0.3, None],
        }
        | {"year_counts": {"2015": 30, "2016": 20}},
    )
    assert (without_sst["sst"], without_sst["series_sst"]) == (
        dict.fromkeys(with_sst["sst"]),
        [None, None],
    )
    assert (
        without_sst["first_year"],
        without_sst["year_counts"],
        without_sst["has_monthly"],
    ) == (None, {}, True)
    assert undated.keys() == with_sst.keys() - {"has_monthly"}
    assert_same_json(
        documents,
        {
            "footprints/0.json": {
                "id": 0,
                "cells": [[-6.0, 53.5, 40], [-6.1, 53.5, 10]],
            },
            "footprints/1.json": {"id": 1, "cells": [[12.3, -40.0, 7]]},
            "footprints/2.json": {"id": 2, "cells": [[-6.0, 53.5, 1]]},
            "monthly/index.json": {"ids": [0, 1]},
            "monthly/0.json": {
                "id": 0,
                "aphia_id": 100,
                "scientific_name": NAME,
                "months": ["2015-01", "2016-07"],
            }
            | {
                "cells": [[-6.0, 53.5]],
                "frames": {"2015-01": [[0, 12]], "2016-07": [[0, 8]]},
            },
            "monthly/1.json": {
                "id": 1,
                "aphia_id": 200,
                "scientific_name": None,
                "months": ["9999-03"],
            }
            | {"cells": [[12.3, -40.0]], "frames": {"9999-03": [[0, 7]]}},
            "cells.json": {"grid_precision": 3, "cells": [[-6.0, 53.5], [-8.0, -54.5]]},
            "density.json": {"cells": [[0, 7, 0.3], [1, 2, None], [0, 1, 0.3]]},
        },
    )
