"""Test that streaming jobs match the batch results regardless of arrival order or interruptions."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from nichegrid.errors import NicheGridError
from nichegrid.queries import inputs
from nichegrid.streaming import jobs
from nichegrid.streaming.arrivals import Arrivals
from tests.builders import make_field, frame, rows, force_many_partitions
from tests.comparison import assert_matches_reference

STREAMS = {
    "stream_footprints": lambda source, _, output_dir: jobs.track_footprints(
        source, output_dir
    ),
    "stream_daily_intake": lambda source, _, output_dir: jobs.track_daily_intake(
        source, output_dir
    ),
    "stream_new_cells": lambda source, data_dir, output_dir: jobs.track_new_cells(
        source, inputs.species(source.spark, data_dir), output_dir
    ),
    "stream_sighting_sst": lambda source, data_dir, output_dir: jobs.track_sighting_temperatures(
        source, inputs.field(source.spark, data_dir), 2015, 2018, output_dir
    ),
    "stream_monthly_field": lambda source, data_dir, output_dir: jobs.track_monthly_means(
        source,
        inputs.table(source.spark, data_dir, "sst_files"),
        inputs.MONTHS,
        output_dir,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_restart_after_crash_does_not_lose_or_duplicate_records(
    spark, awkward_dir, tmp_path, name
):
    table_name, make_source = (
        ("sst_blocks", Arrivals.of_blocks)
        if "field" in name
        else ("occurrences", Arrivals.of_dump)
    )
    input_table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
    batch_indices = np.array_split(
        np.random.default_rng(0).permutation(len(input_table)), 3
    )
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "stream"
    input_dir.mkdir()

    def run_batches(*batch_ids):
        for batch_id in batch_ids:
            pq.write_table(
                input_table.take(batch_indices[batch_id]),
                input_dir / f"{batch_id}.parquet",
            )
        if 2 in batch_ids:
            os.utime(
                input_dir / "2.parquet", (1e9, 1e9)
            )  # Late-arriving file with an old modification time
        return STREAMS[name](
            make_source(spark, str(input_dir), files_per_batch=1),
            awkward_dir,
            str(output_dir),
        )

    run_batches(0, 1)
    # Simulate a crash after the second micro-batch is written but before it is committed to the checkpoint.
    for commit_file in ("1", ".1.crc"):
        (output_dir / "progress" / "commits" / commit_file).unlink()
    assert_matches_reference(name, awkward_dir, run_batches(2).toArrow())
    assert not spark.streams.active


def test_temperature_lookup_for_skewed_sightings_avoids_shuffle(spark):
    field = make_field(spark, ["2016-01"], [0, 1], [0, 1], [[[10, 11], [np.nan, 13]]])
    expected = [("2016-01", 0, 1, 11)] * 50 + [
        ("2016-01", 1, 0, None),
        ("2016-01", 1, 1, 13),
        ("2016-02", 0, 0, None),
    ]
    with force_many_partitions(spark):
        sampled_df = field.sample_months(
            frame(spark, "ym string, yi int, xi int", [row[:3] for row in expected])
        )
        assert rows(sampled_df) == expected
        assert (
            "hashpartitioning"
            not in sampled_df._jdf.queryExecution().executedPlan().toString()
        )


def test_rejects_existing_table_created_by_file_sink(spark, awkward_dir, tmp_path):
    (tmp_path / "table" / "_spark_metadata").mkdir(parents=True)
    source = Arrivals.of_dump(spark, f"{awkward_dir}/occurrences.parquet")
    field = make_field(spark, ["2016-01"], [0], [0], [[[9]]])
    with pytest.raises(NicheGridError, match="use a new folder"):
        jobs.track_sighting_temperatures(source, field, 2015, 2018, str(tmp_path))
