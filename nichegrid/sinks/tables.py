"""Parquet table writers supporting full overwrite, versioned append and upsert by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.errors import MissingInputError
from nichegrid.session import run_concurrently


def write_tables(
    folder: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, str] | None = None,
) -> dict[str, DataFrame]:
    """Write each table to ``<folder>/<name>`` and read it back. No table is replaced unless all writes succeed."""
    spark = next(iter(tables.values())).sparkSession
    with storage.replacing_in(spark, folder) as staging_dir:
        write_jobs = [
            partial(
                df.write.parquet,
                f"{staging_dir}/{name}",
                partitionBy=(partition_by or {}).get(name),
            )
            for name, df in tables.items()
        ]
        run_concurrently(spark, *write_jobs)
    return {
        name: spark.read.schema(df.schema)
        .parquet(f"{folder}/{name}")
        .select(*df.columns)
        for name, df in tables.items()
    }


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Overwrite the table at ``path`` and return a DataFrame that reads it back."""
    folder, name = storage.split(df.sparkSession, path)
    return write_tables(
        folder, {name: df}, {name: partition_by} if partition_by else None
    )[name]


def write_partitioned_by_flag(df: DataFrame, path: str, flag_col: str) -> DataFrame:
    """Like ``write_table``, but partition by the non-null boolean column ``flag_col`` using constant memory.

    A regular partitioned write first sorts all rows in each task. This streams each partition to its directory in a
    separate write instead, so ``df`` is computed twice and must be deterministic.
    """
    spark = df.sparkSession
    partitions = {
        "true": df.filter(F.col(flag_col)),
        "false": df.filter(~F.col(flag_col)),
    }
    with storage.replacing(spark, path) as staging_dir:
        write_jobs = [
            partial(
                part_df.drop(flag_col).write.parquet,
                f"{staging_dir}/{flag_col}={value}",
            )
            for value, part_df in partitions.items()
        ]
        # Write an empty DataFrame to create the _SUCCESS marker in the table root.
        df.limit(0).write.parquet(staging_dir, partitionBy=flag_col)
        run_concurrently(spark, *write_jobs)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class VersionedTable:
    """A table partitioned by ``version``. Each version is immutable and committed atomically by a single rename."""

    spark: SparkSession
    folder: str

    def path(self, version: int) -> str:
        return f"{self.folder}/version={version}"

    def versions(self) -> list[int]:
        names = storage.list_children(self.spark, self.folder)
        return sorted(
            int(name.removeprefix("version="))
            for name in names
            if name.startswith("version=")
        )

    def append(self, version: int, df: DataFrame) -> None:
        with storage.staging(self.spark, self.folder) as staging_dir:
            df.write.parquet(f"{staging_dir}/rows")
            storage.rename(self.spark, f"{staging_dir}/rows", self.path(version))

    def read(self, versions: Sequence[int] | None = None) -> DataFrame:
        """Read the given versions (all by default), including the ``version`` partition column."""
        paths = [
            self.path(version)
            for version in (self.versions() if versions is None else versions)
        ]
        if not paths:
            raise MissingInputError(f"nothing has been stored in {self.folder}")
        return self.spark.read.option("basePath", self.folder).parquet(*paths)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost is proportional to the number of changed rows.

    Each upsert appends a version, and reads merge the versions by key: columns listed in ``merge`` are aggregated
    with 'sum', 'min' or 'max', and all others take the latest value. The table is compacted every ``compact_every``
    upserts, which bounds the number of versions a read has to merge.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    merge: Mapping[str, str] = field(default_factory=dict)
    compact_every: int = 16

    @property
    def changes(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/changes")

    @property
    def _compacted(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/compacted")

    def latest_version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        return max(self.changes.versions(), default=-1)

    def upsert(self, version: int, df: DataFrame, delete_where: str = "false") -> bool:
        """Insert or update the rows of ``df``, deleting the keys of rows that match ``delete_where``.

        Versions must increase. Returns False without writing if the table is already at or past ``version``.
        """
        if version <= self.latest_version():
            return False
        self.changes.append(
            version, df.selectExpr("*", f"({delete_where}) IS TRUE AS deleted")
        )
        if len(self._current_versions()[1]) >= self.compact_every:
            self._compacted.append(
                version, self.read().selectExpr("*", "false AS deleted")
            )
        return True

    def read(self) -> DataFrame:
        """Return the current state of the table."""
        base_versions, delta_versions = self._current_versions()
        df = (
            self._compacted.read(base_versions)
            if base_versions
            else self.changes.read(delta_versions)
        )
        if base_versions and delta_versions:
            df = df.unionByName(self.changes.read(delta_versions))
        if len(base_versions) + len(delta_versions) > 1:
            value_cols = [
                column for column in df.columns if column not in (*self.keys, "version")
            ]
            df = df.groupBy(*self.keys).agg(*map(self._merged, value_cols))
        return df.filter("NOT deleted").drop("deleted", "version")

    def _current_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest compacted version, if any, and the versions upserted after it."""
        base = self._compacted.versions()[-1:]
        return base, [
            version
            for version in self.changes.versions()
            if not base or version > base[0]
        ]

    def _merged(self, column: str) -> Column:
        agg_expr = (
            f"{self.merge[column]}({column})"
            if column in self.merge
            else f"max_by({column}, version)"
        )
        return F.expr(agg_expr).alias(column)
