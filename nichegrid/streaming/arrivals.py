"""Streaming Parquet file sources and helpers for loading them into tables exactly once."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from nichegrid import storage
from nichegrid.session import SHUFFLE_PARTITIONS, get_shuffle_partitions
from nichegrid.sinks.tables import KeyedTable
from nichegrid.sources.landing import SCHEMAS
from nichegrid.sources.occurrences import PROVENANCE_FIELDS, resolve_dump_schema

FILES_PER_BATCH = 1000

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONFIG = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Arrivals:
    """A streaming source over a directory of incoming Parquet files that share one ``schema``."""

    spark: SparkSession
    folder: str
    schema: StructType | str
    files_per_batch: int = FILES_PER_BATCH

    @classmethod
    def of_dump(
        cls, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ) -> Arrivals:
        return cls(
            spark,
            folder,
            resolve_dump_schema(spark, folder, PROVENANCE_FIELDS),
            files_per_batch,
        )

    @classmethod
    def of_blocks(
        cls, spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
    ) -> Arrivals:
        return cls(
            spark,
            storage.require_path(spark, folder, "the grid blocks"),
            SCHEMAS["sst_blocks"],
            files_per_batch,
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        return reader.option("maxFileAge", "36500d").parquet(self.folder)

    def replayed(self, num_batches: int, scratch_dir: str) -> Arrivals:
        """Return a source that replays the existing files in about ``num_batches`` micro-batches, e.g. for a backfill.

        If there are too few files, the data is first rewritten as smaller files in ``scratch_dir``.
        """
        df = self.spark.read.schema(self.schema).parquet(self.folder)
        source_dir = self.folder
        if len(df.inputFiles()) < max(num_batches, 2):
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / (4 * num_batches))
            ).parquet(scratch_dir)
            df = self.spark.read.schema(self.schema).parquet(scratch_dir)
            source_dir = scratch_dir
        return Arrivals(
            self.spark,
            source_dir,
            self.schema,
            max(1, math.ceil(len(df.inputFiles()) / num_batches)),
        )


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all available data, checkpointing to ``checkpoint_dir`` on shared storage.

    State grows with the data, so RocksDB is used unless the session already configures a state store provider.
    """
    state_store_conf = (
        {} if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) else _ROCKSDB_STATE_CONFIG
    )
    defaults = {SHUFFLE_PARTITIONS: get_shuffle_partitions(spark), **state_store_conf}
    temp_conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in temp_conf.items():
        spark.conf.set(key, value)
    try:
        query = (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in temp_conf:
            spark.conf.unset(key)
    query.awaitTermination()


def merge_batches(
    stream_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    checkpoint_dir: str,
) -> None:
    """Aggregate each micro-batch independently and upsert the result into ``table``.

    This suits mergeable aggregates: the table holds all the state, which a state store would only duplicate.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, aggregate(batch_df))

    run_available_now(
        table.spark, stream_df.writeStream.foreachBatch(upsert_batch), checkpoint_dir
    )


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Execute a replayed micro-batch whose output was written before a restart, so its state is still committed."""
    batch_df.write.format("noop").mode("append").save()
