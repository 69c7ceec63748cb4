"""Test data builders and helpers. All names, locations and readings are synthetic."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nichegrid.operators.field import Field
from nichegrid.operators.grid import Axis, Grid

FOOTPRINT_SCHEMA = "aphia_id bigint, lng double, lat double, n bigint"
MONTHLY_SCHEMA = "aphia_id bigint, ym string, lng double, lat double, n bigint"

_INTERPRETED_FIELD_TYPES = {
    "aphiaid": pa.int64(),
    "decimalLongitude": pa.float64(),
    "decimalLatitude": pa.float64(),
}
_INTERPRETED_FIELD_TYPES |= dict.fromkeys(
    ("year", "month", "day", "occurrenceRemarks"), pa.string()
)
_DUMP_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "dataset_id": pa.int64(),
        "loaded_at": pa.timestamp("us", "UTC"),
        "dropped": pa.bool_(),
        "interpreted": pa.struct(_INTERPRETED_FIELD_TYPES),
    }
)


def frame(spark: SparkSession, schema: str, data: Sequence[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in data], arrow_schema
        )
    )


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def make_field(
    spark: SparkSession,
    months: Sequence[str],
    lats: Sequence[float],
    lons: Sequence[float],
    sst,
) -> Field:
    """Build a ``Field`` from an array of shape (months, lats, lons), where NaN marks a missing temperature."""
    cells = [
        (months[t], float(lats[y]), float(lons[x]), float(value))
        for (t, y, x), value in np.ndenumerate(np.asarray(sst, float))
        if not np.isnan(value)
    ]
    means_df = frame(spark, "ym string, lat double, lon double, sst double", cells)
    return Field.of(months, Grid(Axis(lats), Axis(lons)), means_df)


def make_record(
    record_id: int,
    taxon: int | None = 1,
    lng: float | None = 10.0,
    lat: float | None = 20.0,
    seen: tuple[str | None, ...] = ("2016", "7", "1"),
    dataset: int = 1,
    loaded: str = "2017-01-01",
    dropped: bool | None = False,
) -> dict:
    return {
        "record_id": record_id,
        "dataset_id": dataset,
        "loaded_at": datetime.fromisoformat(loaded).replace(tzinfo=UTC),
        "dropped": dropped,
        "interpreted": dict(
            zip(_INTERPRETED_FIELD_TYPES, (taxon, lng, lat, *seen, "calm sea\nno wind"))
        ),
    }


def write_dump(path: Path, records: Sequence[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, _DUMP_SCHEMA), path)
    return str(path)


def npz(**arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def load_json_documents(folder: Path | str) -> dict[str, object]:
    """Parse every JSON file under ``folder``, keyed by relative path. NaN and Infinity are rejected."""

    def reject_constant(constant: str) -> None:
        raise AssertionError(f"{constant} is not JSON")

    return {
        str(path.relative_to(folder)): json.loads(
            path.read_text(encoding="utf-8"), parse_constant=reject_constant
        )
        for path in Path(folder).rglob("*.json")
    }


def get_file_stats(folder: Path | str) -> dict[str, tuple[int, int]]:
    """Return the inode and modification time of every file under ``folder``, for detecting changes."""
    files = (path for path in Path(folder).rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each of its stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    return [
        jvm_sc.statusStore().lastStageAttempt(stage)
        for stage in {stage_id for job in jobs for stage_id in job.stageIds}
    ]


def force_many_partitions(spark: SparkSession):
    """Return a context manager that makes even tiny inputs shuffle across many partitions, as large inputs do."""
    conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    return settings(spark, conf)
