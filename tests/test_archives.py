"""Tests for regional archives, checked against Python reference implementations."""

import io
import tracemalloc
from collections import Counter
from contextlib import suppress

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import StorageError
from nichegrid.operators.regional import compute_regional_series
from nichegrid.plans.intake import import_field_archives
from nichegrid.queries import inputs, niches, temperature
from nichegrid.session import materialize
from nichegrid.sources.archives import (
    get_archive_values,
    decode_archive,
    decode_archives,
    read_archive_files,
)
from nichegrid.sources.landing import SCHEMAS
from tests.builders import frame, npz, rows
from tests.comparison import assert_same_rows, run_reference_sql


def load_valid_archives(data_dir):
    """Map each valid archive's ID to (months, lats, lons, sst). Axes are sorted (coordinate, stored index) pairs."""
    archives = {}
    for archive_id, payload in rows(
        pq.read_table(f"{data_dir}/field_archives.parquet")
    ):
        with suppress(Exception):
            months, lats, lons, sst = (
                np.load(io.BytesIO(payload))[name]
                for name in ("months", "lats", "lons", "sst")
            )
            if sst.shape == (len(months), len(lats), len(lons)):
                axes = [
                    sorted((float(point), index) for index, point in enumerate(axis))
                    for axis in (lats, lons)
                ]
                archives[archive_id] = months.tolist(), *axes, sst.astype(float)
    return archives


def series(data_dir):
    cell_counts = Counter()
    for _, lng, lat, n in rows(run_reference_sql("all_footprints", data_dir)):
        cell_counts[lng, lat] += n
    expected = []
    for archive_id, (months, lats, lons, sst) in load_valid_archives(data_dir).items():
        covered_cells = [
            (
                min(lats, key=lambda point: abs(point[0] - lat))[1],
                min(lons, key=lambda point: abs(point[0] - lng))[1],
                n,
            )
            for (lng, lat), n in cell_counts.items()
            if lats
            and lons
            and lats[0][0] <= lat <= lats[-1][0]
            and lons[0][0] <= lng <= lons[-1][0]
        ]
        for month_index, ym in enumerate(months):
            readings = [
                (n, sst[month_index, y, x])
                for y, x, n in covered_cells
                if np.isfinite(sst[month_index, y, x])
            ]
            total_weight = sum(n for n, _ in readings)
            mean = (
                sum(n * value for n, value in readings) / total_weight
                if total_weight
                else None
            )
            expected.append(
                (archive_id, month_index, ym, len(covered_cells), total_weight, mean)
            )
    return expected


def test_values_stay_aligned_with_sorted_coordinates(spark, data_dir):
    expected = [
        (
            archive_id,
            month_index,
            yi,
            xi,
            ym,
            lat,
            lon,
            sst[month_index, y, x] if np.isfinite(sst[month_index, y, x]) else None,
        )
        for archive_id, (months, lats, lons, sst) in load_valid_archives(
            data_dir
        ).items()
        for month_index, ym in enumerate(months)
        for yi, (lat, y) in enumerate(lats)
        for xi, (lon, x) in enumerate(lons)
    ]
    assert_same_rows(
        temperature.import_field_archives(spark, data_dir).toArrow(), expected
    )


def test_sst_series_over_covered_cells_matches_reference(spark, data_dir):
    assert_same_rows(
        niches.archive_sst_series(spark, data_dir).toArrow(), series(data_dir)
    )


def test_splitting_skewed_block_across_tasks_preserves_series(spark, awkward_dir):
    decoded_df = materialize(
        decode_archives(
            inputs.table(spark, awkward_dir, "field_archives"), values_per_piece=4
        )
    )
    result_df = compute_regional_series(
        inputs.sightings(spark, awkward_dir), decoded_df, rectangles_per_task=3
    )
    assert_same_rows(result_df.toArrow(), series(awkward_dir))


def test_unreadable_archives_are_quarantined_without_unpickling(spark, tmp_path):
    class MaliciousPickle:
        """Test payload that creates a file if it is unpickled."""

        def __reduce__(self):
            return open, (str(tmp_path / "tripped"), "w")

    arrays = {
        "lats": np.float32([2, 1]),
        "lons": np.float32([5]),
        "sst": np.float32([[[7], [8]]]),
    }
    payloads = [
        (1, npz(months=["2012-01"], **arrays)),
        (2, npz(months=[MaliciousPickle()], **arrays)),
        (3, b"PK"),
    ]
    import_field_archives(
        frame(spark, SCHEMAS["field_archives"], payloads), str(tmp_path)
    )
    assert not (tmp_path / "tripped").exists()
    assert [
        row[0] for row in rows(pq.read_table(tmp_path / "unreadable_archives"))
    ] == [2, 3]
    assert rows(pq.read_table(tmp_path / "axes")) == [
        (1, "lat", 0, 1),
        (1, "lat", 1, 2),
        (1, "lon", 0, 5),
    ]
    assert rows(pq.read_table(tmp_path / "months")) == [(1, 0, "2012-01")]


@pytest.mark.parametrize(("order", "kind"), [("C", "<f4"), ("F", ">i4")])
def test_multi_month_archive_is_spread_across_partitions(spark, tmp_path, order, kind):
    sst = np.array(np.arange(40 * 5 * 6).reshape(40, 5, 6), kind, order=order)
    months = [f"{year}-01" for year in range(1960, 2000)]
    lats = [4, 3, 2, 1, 0]
    lons = [3, 4, 5, 0, 1, 2]
    np.savez_compressed(
        tmp_path / "global.npz", months=months, lats=lats, lons=lons, sst=sst
    )
    values_df = get_archive_values(
        materialize(
            decode_archives(
                read_archive_files(spark, str(tmp_path)), values_per_piece=12
            )
        )
    )
    assert rows(values_df.drop("archive_id")) == sorted(
        (t, lats[y], lons[x], months[t], lats[y], lons[x], value)
        for (t, y, x), value in np.ndenumerate(sst)
    )
    partition_sizes = rows(
        values_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert len(partition_sizes) == 4 and all(
        size < 0.4 * sst.size for _, size in partition_sizes
    )


@pytest.mark.parametrize("order", "CF")
def test_decoder_peak_memory_is_bounded(tmp_path, order):
    sst = np.ones((100, 300, 500), "float32", order)
    np.savez_compressed(
        tmp_path / "global.npz",
        months=["2015-01"] * 100,
        lats=range(300),
        lons=range(500),
        sst=sst,
    )
    tracemalloc.start()
    with open(tmp_path / "global.npz", "rb") as file:
        total = sum(
            row["sst"].sum() for row in decode_archive(file, 100_000) if "sst" in row
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert total == sst.size and peak < sst.nbytes / 10


def test_corruption_in_last_month_rejects_entire_archive():
    sst = np.zeros((50, 100, 100), "float32")
    sst[-1, -1, -1] = 12.345
    payload = npz(months=["2015-01"] * 50, lats=range(100), lons=range(100), sst=sst)
    corrupted = payload.replace(
        np.float32(12.345).tobytes(), np.float32(99).tobytes()
    )  # intentionally corrupted
    (error_row,) = decode_archive(io.BytesIO(corrupted), 1_000)
    assert "CRC" in error_row["problem"]


def test_any_read_failure_raises_storage_error_instead_of_reporting_corruption():
    class FlakyStream(io.BytesIO):
        """Fake stream that simulates a connection reset on a given read."""

        def __init__(self, content, fail_on_read=None):
            super().__init__(content)
            self.failing, self.reads = fail_on_read, 0

        def read(self, size=-1):
            self.reads += 1
            if self.reads == self.failing:
                raise ConnectionResetError("connection reset")
            return super().read(size)

    payload = npz(
        months=["2015-01", "2015-02"],
        lats=range(60),
        lons=range(60),
        sst=np.ones((2, 60, 60), "float32"),
    )
    healthy_stream = FlakyStream(payload)
    assert (
        sum(len(row.get("sst", ())) for row in decode_archive(healthy_stream, 1_000))
        == 2 * 60 * 60
    )
    for fail_on_read in range(1, healthy_stream.reads + 1):
        with pytest.raises(StorageError, match="connection reset"):
            list(decode_archive(FlakyStream(payload, fail_on_read), 1_000))


def test_archive_corrupted_at_any_byte_is_rejected_or_decoded_correctly(tmp_path):
    def write_and_decode(content):
        (path := tmp_path / "sea.npz").write_bytes(content)
        with storage.open_file(f"file:{path}") as file:
            return [
                {name: np.asarray(row[name]).tolist() for name in row}
                for row in decode_archive(file, 4)
            ]

    sst = np.arange(12, dtype="float32").reshape(2, 2, 3)
    np.savez_compressed(
        file := io.BytesIO(),
        months=["2015-01", "2015-02"],
        lats=[1, 0],
        lons=[4, 5, 6],
        sst=sst,
    )
    payload = file.getvalue()
    expected = write_and_decode(payload)
    assert [
        value for row in expected for value in row.get("sst", ())
    ] == sst.ravel().tolist()
    for offset, byte in enumerate(
        payload
    ):  # intentionally truncate and corrupt at each offset
        for corrupted in (
            payload[:offset],
            payload[:offset] + bytes([byte ^ 0xFF]) + payload[offset + 1 :],
        ):
            actual = write_and_decode(corrupted)
            assert actual == expected or list(map(list, actual)) == [["problem"]]
