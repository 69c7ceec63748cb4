"""Executor-side file operations on shared storage.

Tasks may be retried or run twice, so each file is written under a unique temporary name and then renamed.
"""

from __future__ import annotations

import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.session import get_shuffle_partitions
from nichegrid.storage import SharedFolder

_NAMES_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileSink:
    """Stages files in ``drafts`` and moves each one to ``folder`` once it is fully written."""

    folder: SharedFolder
    drafts: SharedFolder

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        temp_name = uuid.uuid4().hex
        with self.drafts.create(temp_name) as stream:
            yield stream
        self.drafts.move(temp_name, self.folder, name)


@contextmanager
def file_sink(spark: SparkSession, folder: str) -> Iterator[FileSink]:
    """Yield a ``FileSink`` for ``folder``, for use by tasks that run inside the block."""
    storage.make_folder(spark, folder)
    with storage.staging(spark, storage.split(spark, folder)[0]) as staging_dir:
        yield FileSink(
            SharedFolder.at(spark, folder), SharedFolder.at(spark, staging_dir)
        )


def for_each_file(files: DataFrame, action: Callable[..., None]) -> None:
    """Call ``action`` on the executors with each row's values. The first column must identify the file.

    Rows are tiny relative to the work they trigger, so an explicit partition count prevents AQE from coalescing them.
    Partitioning on a hash of the name stops Spark from reusing an upstream shuffle on the name instead.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                action(*row.values())
        return iter(())

    repartitioned_df = files.repartition(
        get_shuffle_partitions(files.sparkSession), F.xxhash64(files.columns[0])
    )
    repartitioned_df.mapInArrow(process_partition, "done boolean").collect()


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's text or binary ``body`` to the file named by ``file_name``."""
    with file_sink(files.sparkSession, folder) as sink:

        def write_file(name: str, body: bytes) -> None:
            with sink.create(name) as stream:
                stream.write(body)

        for_each_file(files.selectExpr("file_name", "binary(body)"), write_file)


def copy_files(files: DataFrame, source_folder: str, folder: str) -> None:
    """Copy the files listed in the ``file_name`` column from ``source_folder`` to ``folder``."""
    source = SharedFolder.at(files.sparkSession, source_folder)
    with file_sink(files.sparkSession, folder) as sink:

        def copy_file(name: str) -> None:
            with source.open(name) as src, sink.create(name) as dst:
                shutil.copyfileobj(src, dst)

        for_each_file(files.select("file_name"), copy_file)


def list_files(spark: SparkSession, folder: str, recursive: bool = False) -> DataFrame:
    """Return the ``file_name`` of every file in ``folder``, including empty and hidden files that Spark readers skip.

    A directory listing is a single file system operation, so it runs in one task and the result is repartitioned.
    """
    shared_folder = SharedFolder.at(spark, folder)

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names in batched(shared_folder.file_names(recursive), _NAMES_PER_BATCH):
            yield pa.record_batch({"file_name": list(names)})

    files = spark.range(1, numPartitions=1).mapInArrow(
        iter_name_batches, "file_name string"
    )
    return files.repartition(get_shuffle_partitions(spark), "file_name")


def archive_files(files: DataFrame, folder: str) -> None:
    """Move the files listed in the ``file_name`` column from ``folder`` to the archive under its parent directory."""
    spark = files.sparkSession
    parent, folder_name = storage.split(spark, folder)
    source = SharedFolder.at(spark, folder)
    archive = SharedFolder.at(
        spark, f"{storage.new_archive_path(parent)}/{folder_name}"
    )

    def archive_file(name: str) -> None:
        if source.has(name):
            source.move(name, archive, name)

    for_each_file(files.select("file_name"), archive_file)


def swap_staged_files(
    moves: DataFrame, folder: str, staged_folder: str, archive_folder: str
) -> None:
    """Archive current files and move staged files into place, as a distributed ``storage.swap_entries``.

    Each row of ``moves`` holds a file name and a flag indicating whether a new version of the file was staged.
    """
    spark = moves.sparkSession
    current, staged, archive = (
        SharedFolder.at(spark, path) for path in (folder, staged_folder, archive_folder)
    )

    def swap_file(name: str, has_new_version: bool) -> None:
        if has_new_version and not staged.has(name):
            return
        if current.has(name):
            current.move(name, archive, name)
        if has_new_version:
            staged.move(name, current, name)

    for_each_file(moves, swap_file)
