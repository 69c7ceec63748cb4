"""Incremental updates to the stored footprints of all taxa when datasets are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.errors import MissingInputError
from nichegrid.operators.counts import FOOTPRINT_KEYS, footprints, sightings, total
from nichegrid.operators.joins import (
    filter_by_keys,
    lookup,
    materialize_with_broadcast_hint,
)
from nichegrid.sinks.tables import VersionedTable, KeyedTable

_DATASET_CELL_KEYS = ("dataset_id", *FOOTPRINT_KEYS)


def find_pending_deliveries(deliveries: DataFrame, applied: DataFrame) -> DataFrame:
    """Return ``dataset_id`` and ``loaded_at`` of each dataset's latest delivery, if newer than any ``applied`` one."""
    latest = deliveries.groupBy("dataset_id").agg(F.expr("max(loaded_at) AS loaded_at"))
    watermarks = applied.groupBy("dataset_id").agg(
        F.expr("max(loaded_at) AS applied_at")
    )
    is_new = "applied_at IS NULL OR loaded_at > applied_at"
    return (
        latest.join(watermarks, "dataset_id", "left").filter(is_new).drop("applied_at")
    )


class FootprintStore:
    """A footprint table backed by an append-only ledger of each dataset's contribution.

    A new delivery is first appended to the ledger as a delta (its counts minus the dataset's previous counts), plus a
    row with its delivery timestamp. Pending ledger versions are then upserted into the footprint table. Each step is
    one atomic commit, so a rerun after a failure at any point applies every delivery exactly once, without rereading
    the dump.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._ledger = VersionedTable(spark, f"{folder}/ledger")
        self._table = KeyedTable(spark, f"{folder}/footprints", FOOTPRINT_KEYS)

    def load(self, records: DataFrame) -> None:
        """Initialize the store from the records of the full dump, unless it is already initialized."""
        if not self._ledger.versions():
            self._ledger.append(
                0,
                total(sightings(records), *_DATASET_CELL_KEYS).selectExpr(
                    "*", "timestamp(NULL) AS loaded_at"
                ),
            )
        self._catch_up()

    def apply(self, deliveries: DataFrame) -> DataFrame:
        """Replace each dataset's previous contribution with its latest delivery and return the changed cells."""
        versions = self._ledger.versions()
        if not versions:
            raise MissingInputError(
                f"no footprints have been loaded into {self._table.folder}"
            )
        ledger = self._ledger.read()
        pending = materialize_with_broadcast_hint(
            find_pending_deliveries(
                deliveries, ledger.filter("version > 0 AND loaded_at IS NOT NULL")
            )
        )
        if not pending.isEmpty():
            additions = sightings(
                lookup(deliveries, pending, ["dataset_id", "loaded_at"])
            ).select(*_DATASET_CELL_KEYS, "n")
            retractions = filter_by_keys(ledger, pending, "dataset_id").selectExpr(
                *_DATASET_CELL_KEYS, "-n AS n"
            )
            delta = total(
                additions.unionByName(retractions), *_DATASET_CELL_KEYS
            ).filter("n != 0")
            self._ledger.append(
                versions[-1] + 1, delta.unionByName(pending, allowMissingColumns=True)
            )
        return self._changes(self._catch_up())

    def read(self) -> DataFrame:
        """Return the current footprints."""
        return self._table.read().select(*FOOTPRINT_KEYS, "n")

    def _catch_up(self) -> list[int]:
        table_version = self._table.latest_version()
        pending_versions = [
            version for version in self._ledger.versions() if version > table_version
        ]
        for version in pending_versions:
            delta = footprints(self._ledger.read([version])).filter("n != 0")
            before = (self.read() if version else delta.limit(0)).withColumnRenamed(
                "n", "n_before"
            )
            merged = delta.join(before, list(FOOTPRINT_KEYS), "left").fillna(
                {"n_before": 0}
            )
            after = merged.withColumn("n", F.expr("nullif(n_before + n, 0)"))
            self._table.upsert(version, after, delete_where="n IS NULL")
        return pending_versions

    def _changes(self, versions: list[int]) -> DataFrame:
        changelog = (
            self._table.changes.read(versions)
            if versions
            else self._table.changes.read([0]).limit(0)
        )
        net_changes = changelog.groupBy(*FOOTPRINT_KEYS).agg(
            F.expr("min_by(n_before, version) AS n_before"),
            F.expr("max_by(coalesce(n, 0), version) AS n_after"),
        )
        action_expr = "CASE WHEN n_before = 0 THEN 'insert' WHEN n_after = 0 THEN 'delete' ELSE 'update' END AS action"
        return net_changes.filter("n_before != n_after").selectExpr("*", action_expr)
