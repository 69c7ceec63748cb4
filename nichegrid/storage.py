"""File system utilities for directories and small files on any storage that Spark supports.

Outputs are never overwritten in place. They are written to a staging directory and renamed into position, so a failed
job leaves the previous output intact, and a job killed between two renames is recovered by the next run.
Replaced outputs are archived in a separate ``_replaced`` directory; this package never deletes a previous run's files.
"""

from __future__ import annotations

import json
import posixpath
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from nichegrid.errors import MissingInputError

REPLACED_FOLDER = "_replaced"

# Manifest listing the entries being swapped. It exists in the target directory only while a swap is in progress.
_SWAP_MANIFEST_FILE = "_swapping.json"
_swap_lock = threading.RLock()

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, resolved the same way Spark resolves it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its fully qualified parent directory and its base name."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return parent, name


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str, what: str) -> str:
    """Return ``path`` if it exists; otherwise raise ``MissingInputError``, describing the input as ``what``."""
    if not exists(spark, path):
        raise MissingInputError(f"{what} not found at {path}")
    return path


def list_children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small directory (e.g. months or versions), or ``[]`` if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def has_child_with_suffix(spark: SparkSession, folder: str, suffix: str) -> bool:
    """Return whether any entry name in ``folder`` ends with ``suffix``. Safe for large directories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if entries.next().getPath().getName().endswith(suffix):
            return True
    return False


def get_total_size(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not exist."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON metadata file. Fails if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, ensure_ascii=False, allow_nan=False).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON metadata file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def new_archive_path(parent: str) -> str:
    """Return a unique, timestamped path under ``parent`` for archiving replaced output."""
    return f"{parent}/{REPLACED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def list_expired_outputs(spark: SparkSession, parent: str, keep: int) -> list[str]:
    """Return the archived outputs under ``parent`` that have at least ``keep`` newer archived versions."""
    expired_paths = []
    newer_version_counts = Counter()
    for run in reversed(list_children(spark, f"{parent}/{REPLACED_FOLDER}")):
        for name in list_children(spark, f"{parent}/{REPLACED_FOLDER}/{run}"):
            if newer_version_counts[name] >= keep:
                expired_paths.append(f"{parent}/{REPLACED_FOLDER}/{run}/{name}")
            newer_version_counts[name] += 1
    return expired_paths


@contextmanager
def staging(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden staging directory under ``parent`` and delete it on exit."""
    staging_dir = f"{parent}/_staging-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield staging_dir
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def replacing_in(
    spark: SparkSession,
    folder: str,
    served: bool = False,
    retiring: Sequence[str] = (),
    together: bool = True,
) -> Iterator[str]:
    """Yield a staging directory. On success, its entries replace the entries of the same name in ``folder``.

    Entries listed in ``retiring`` are archived even if they have no replacement. Set ``served`` when the whole folder
    is published, so that staged and archived files are kept next to it rather than inside it. If a rename fails, all
    entries are rolled back when ``together`` is true; otherwise only the current entry is.
    """
    folder = qualify_path(spark, folder)
    parent, name = split(spark, folder)
    recover_pending_swaps(spark, folder)
    with staging(spark, parent if served else folder) as staging_dir:
        yield staging_dir
        archive_dir = (
            f"{new_archive_path(parent)}/{name}" if served else new_archive_path(folder)
        )
        staged_names = list_children(spark, staging_dir)
        names = sorted({*staged_names, *retiring})
        for group in [names] if together else ([name] for name in names):
            _Swap(
                folder,
                staging_dir,
                archive_dir,
                group,
                [name for name in group if name in staged_names],
            ).run(spark)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to. On success, it replaces ``path``."""
    parent, name = split(spark, path)
    with replacing_in(spark, parent) as staging_dir:
        yield f"{staging_dir}/{name}"


def recover_pending_swaps(spark: SparkSession, folder: str) -> None:
    """Complete any swap in ``folder`` that was interrupted when a previous run was killed."""
    with _swap_lock:
        if exists(spark, manifest_path := f"{folder}/{_SWAP_MANIFEST_FILE}"):
            swap = _Swap(**read_json(spark, manifest_path))
            for source, target in swap.moves_left(spark):
                rename(spark, source, target)
            rename(spark, manifest_path, f"{swap.archive}/{_SWAP_MANIFEST_FILE}")


def swap_entries(
    spark: SparkSession,
    arrives: Mapping[str, bool],
    folder: str,
    staged: str,
    archive: str,
) -> None:
    """Move the named entries from ``folder`` to ``archive``, replacing them from ``staged`` where flagged.

    ``arrives`` maps each entry name to whether it has a staged replacement. The call is idempotent: repeating it,
    with or without an interruption, performs only the remaining moves.
    """
    swap = _Swap(
        folder,
        staged,
        archive,
        list(arrives),
        [name for name in arrives if arrives[name]],
    )
    for source, target in swap.moves_left(spark):
        rename(spark, source, target)


@dataclass(frozen=True)
class _Swap:
    """Moves ``leaving`` entries from ``folder`` to ``archive``, and ``arriving`` ones from ``staged`` to ``folder``."""

    folder: str
    staged: str
    archive: str
    leaving: list[str]
    arriving: list[str]

    def moves_left(self, spark: SparkSession) -> Iterator[tuple[str, str]]:
        for name in self.leaving:
            staged_path = f"{self.staged}/{name}"
            current_path = f"{self.folder}/{name}"
            if name in self.arriving and not exists(spark, staged_path):
                continue
            if exists(spark, current_path):
                yield current_path, f"{self.archive}/{name}"
            if name in self.arriving:
                yield staged_path, current_path

    def run(self, spark: SparkSession) -> None:
        manifest_path = f"{self.folder}/{_SWAP_MANIFEST_FILE}"
        completed_moves = []
        with _swap_lock:
            moves = list(self.moves_left(spark))
            if needs_manifest := len(moves) > 1:
                write_json(spark, f"{self.staged}/{_SWAP_MANIFEST_FILE}", asdict(self))
                moves.insert(0, (f"{self.staged}/{_SWAP_MANIFEST_FILE}", manifest_path))
            try:
                for source, target in moves:
                    rename(spark, source, target)
                    completed_moves.append((source, target))
            except BaseException:
                for source, target in reversed(completed_moves):
                    rename(spark, target, source)
                raise
            if needs_manifest:
                fs, hadoop_path = _resolve_hadoop_path(spark, manifest_path)
                fs.delete(hadoop_path, False)


def _resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), rest
    return arrow_fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file listed by Spark from within a Python worker."""
    fs, path = _resolve_arrow_path(uri)
    return fs.open_input_file(path)


@dataclass(frozen=True)
class SharedFolder:
    """A directory that Python workers can access on a mounted file system, HDFS or an object store."""

    fs: arrow_fs.FileSystem
    root: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str) -> SharedFolder:
        return cls(*_resolve_arrow_path(qualify_path(spark, folder)))

    def path(self, name: str) -> str:
        """Return the full path for a relative ``name``. Names come from input data, so path traversal is rejected."""
        if any(segment in ("", ".", "..") for segment in name.split("/")):
            raise ValueError(f"{name!r} is not a file name inside {self.root}")
        return f"{self.root}/{name}"

    def file_names(self, recursive: bool = False) -> list[str]:
        entries = self.fs.get_file_info(
            arrow_fs.FileSelector(self.root, allow_not_found=True, recursive=recursive)
        )
        return [
            posixpath.relpath(entry.path, self.root)
            for entry in entries
            if entry.is_file
        ]

    def has(self, name: str) -> bool:
        return self.fs.get_file_info(self.path(name)).is_file

    def open(self, name: str) -> pa.NativeFile:
        return self.fs.open_input_file(self.path(name))

    def read(self, name: str) -> bytes:
        with self.open(name) as stream:
            return stream.read()

    def create(self, name: str) -> pa.NativeFile:
        return self.fs.open_output_stream(self.path(name), compression=None)

    def move(self, name: str, folder: SharedFolder, new_name: str) -> None:
        target = folder.path(new_name)
        self.fs.create_dir(posixpath.dirname(target))
        self.fs.move(self.path(name), target)
