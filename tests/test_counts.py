"""Tests for checklist curation and count aggregations, using small hand-computed cases."""

import json

import pytest

from nichegrid.errors import MissingInputError, SchemaError
from nichegrid.operators import counts
from nichegrid.operators.curation import curate_checklist
from nichegrid.operators.dictionary import build_frame_dictionaries
from nichegrid.operators.quality import compute_cell_cap_loss
from nichegrid.sources.checklist import (
    deduplicate_pages,
    explode_page_entries,
    parse_pages,
)
from nichegrid.sources.landing import SCHEMAS
from nichegrid.sources.occurrences import read_records
from tests.builders import (
    FOOTPRINT_SCHEMA,
    MONTHLY_SCHEMA,
    frame,
    make_record,
    rows,
    write_dump,
)


def test_quota_is_not_backfilled_after_dropping_duplicate_and_null_ids(spark):
    def make_page(*taxon_ids):
        defaults = {
            "taxonRank": "Species",
            "taxonomicStatus": "accepted",
            "is_marine": True,
        }
        return json.dumps(
            {
                "results": [
                    defaults | {"taxonID": taxon_id, "records": 5}
                    for taxon_id in taxon_ids
                ]
            }
        )

    pages_df = frame(
        spark,
        SCHEMAS["checklist_pages"],
        [(1, "A", 0, make_page(1, 2, 3)), (2, "B", 0, make_page(2, None, 4))],
    )
    quotas_df = frame(
        spark, SCHEMAS["taxon_quotas"], [(0, "A", "seal", 2), (1, "B", "fish", 2)]
    )
    species_df = curate_checklist(
        explode_page_entries(deduplicate_pages(parse_pages(pages_df))), quotas_df
    )
    assert rows(species_df.select("list_pos", "aphia_id", "display_group")) == [
        (0, 1, "seal"),
        (1, 2, "seal"),
    ]


def test_footprint_annual_and_monthly_counts_apply_different_date_filters(
    spark, tmp_path
):
    dates = [("2014", "5"), ("2015", None), ("2015", "13"), ("2015", "6"), (None, "6")]
    records = [
        make_record(i, seen=(*year_month, None), dropped=[False, None][i % 2])
        for i, year_month in enumerate(dates)
    ]
    path = write_dump(
        tmp_path / "dump.parquet",
        [*records, make_record(8, dropped=True), make_record(9, lat=None)],
    )
    cube_df = counts.occurrence_cube(counts.sightings(read_records(spark, path)))
    assert rows(counts.footprints(cube_df)) == [(1, 10.0, 20.0, 5)]
    assert rows(counts.annual_counts(cube_df)) == [(1, 2015, 3)]
    assert rows(counts.monthly_cells(cube_df)) == [(1, "2015-06", 10.0, 20.0, 1)]


def test_reads_dump_with_numeric_date_parts_and_no_provenance_columns(spark, tmp_path):
    field_exprs = "7L AS aphiaid, 1.25D AS decimalLongitude, 2D AS decimalLatitude, 2015.6D AS year, 3 AS month"
    spark.range(2).selectExpr(
        "false AS dropped", f"struct({field_exprs}) AS interpreted"
    ).write.parquet(f"{tmp_path}/dump")
    cube_df = counts.occurrence_cube(
        counts.sightings(read_records(spark, f"{tmp_path}/dump"))
    )
    assert rows(cube_df) == [(7, 1.3, 2.0, 2016, 3, 2)]


def test_missing_dump_or_invalid_schema_raises(spark, tmp_path):
    for path in (tmp_path, tmp_path / "nowhere"):
        with pytest.raises(MissingInputError, match="no Parquet files"):
            read_records(spark, str(path))
    spark.range(1).selectExpr(
        "false AS dropped", "struct(id AS aphiaid) AS interpreted"
    ).write.parquet(f"{tmp_path}/dump")
    with pytest.raises(SchemaError, match="interpreted.decimalLongitude.*dataset_id"):
        read_records(spark, f"{tmp_path}/dump", also_needs=["dataset_id"])


def test_merged_partial_cubes_equal_full_cube(spark, awkward_dir):
    sightings_df = counts.sightings(
        read_records(spark, f"{awkward_dir}/occurrences.parquet")
    )
    partial_cubes = [
        counts.occurrence_cube(sightings_df.filter(predicate))
        for predicate in ("dataset_id < 3", "dataset_id = 3", "dataset_id > 3")
    ]
    assert rows(counts.merge_cubes(*partial_cubes).drop("n_batches")) == rows(
        counts.occurrence_cube(sightings_df)
    )


def test_cell_dictionary_orders_frames_by_smallest_cell_not_date(spark):
    monthly_df = frame(
        spark,
        MONTHLY_SCHEMA,
        [(1, "2016-07", 1, 0, 2), (1, "2015-01", 2, 0, 9), (1, "2016-07", 3, 0, 5)],
    )
    assert rows(build_frame_dictionaries(monthly_df).select("cell_id", "lng")) == [
        (0, 3),
        (1, 1),
        (2, 2),
    ]


def test_cell_cap_drops_lowest_count_cells_and_squares_only_they_cover(spark):
    cells = [
        (1, 0.1, 0.1, 9),
        (1, 5.0, 5.0, 4),
        (1, 0.2, 0.1, 4),
        (1, 0.3, 0.1, 1),
        (1, -0.1, 0.1, 1),
        (2, 0.0, 0.0, 3),
    ]
    assert rows(
        compute_cell_cap_loss(frame(spark, FOOTPRINT_SCHEMA, cells), cap=2)
    ) == [(1, 5, 3, 6, 4, 2), (2, 1, 0, 0, 3, 0)]
