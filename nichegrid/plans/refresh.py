"""Run the full refresh (snapshot, footprints, field and publishing) into one output folder."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage
from nichegrid.errors import NicheGridError, StageFailedError
from nichegrid.plans.field import read_field, store_field
from nichegrid.plans.footprints import refresh_footprints
from nichegrid.plans.layout import Layout
from nichegrid.plans.publish import publish
from nichegrid.plans.species import build_snapshot
from nichegrid.session import run_concurrently
from nichegrid.sources import published
from nichegrid.sources.landing import Landing
from nichegrid.sources.snapshot import read_snapshot

log = logging.getLogger(__name__)

SUMMARY_COLUMNS = (
    "curated_species",
    "published_species",
    "species_without_cells",
    "footprint_rows",
    "footprint_records",
    "cell_universe",
    "species_with_frames",
    "density_rows",
    "field_months",
    "first_month_ocean_cells",
)


@dataclass(frozen=True)
class StageOutcome:
    """The result of a stage: 'ok', 'failed', 'skipped' after an upstream failure, or 'reused' from the last run."""

    stage: str
    status: str
    as_of: str
    seconds: float = 0.0
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.status in ("ok", "reused")


def refresh(
    landing: Landing,
    folder: str,
    as_of: date,
    resume: bool = False,
    from_dump: bool = False,
) -> list[StageOutcome]:
    """Run all four stages and return their outcomes, which are also written to ``runs/<number>/``.

    A failed stage leaves its previous output in place, and publishing proceeds with the stored data; only a publishing
    failure is raised. With ``resume``, stages that succeeded in the last run for the same date are not rerun.
    """
    spark, layout = landing.spark, Layout(folder)
    last_run = max(
        (
            int(name)
            for name in storage.list_children(spark, layout.runs)
            if name.isdecimal()
        ),
        default=0,
    )

    def record_outcome(
        stage: str, status: str, seconds: float = 0.0, error: str | None = None
    ) -> StageOutcome:
        outcome = StageOutcome(stage, status, as_of.isoformat(), seconds, error)
        storage.write_json(
            spark, f"{layout.runs}/{last_run + 1}/{stage}.json", asdict(outcome)
        )
        log.info("stage %s: %s after %.1f s", stage, status, seconds)
        return outcome

    def run_stage(stage: str, job: Callable[[], object], reuse: bool) -> StageOutcome:
        previous = (
            storage.read_json(spark, f"{layout.runs}/{last_run}/{stage}.json")
            if reuse
            else None
        )
        if (
            previous
            and StageOutcome(**previous).succeeded
            and previous["as_of"] == as_of.isoformat()
        ):
            return record_outcome(stage, "reused")
        start_time = time.monotonic()
        try:
            job()
        except Exception as error:
            log.error(
                "stage %s failed: %s",
                stage,
                error,
                exc_info=not isinstance(error, NicheGridError),
            )
            return record_outcome(
                stage,
                "failed",
                time.monotonic() - start_time,
                f"{type(error).__name__}: {error}",
            )
        return record_outcome(stage, "ok", time.monotonic() - start_time)

    def run_snapshot_and_footprints() -> list[StageOutcome]:
        snapshot_outcome = run_stage(
            "snapshot",
            lambda: build_snapshot(landing, folder, as_of, from_dump=from_dump),
            resume,
        )
        if not snapshot_outcome.succeeded:
            return [snapshot_outcome, record_outcome("footprints", "skipped")]
        footprints_job = partial(
            refresh_footprints, spark, landing.path("occurrences"), folder
        )
        return [
            snapshot_outcome,
            run_stage(
                "footprints", footprints_job, reuse=snapshot_outcome.status == "reused"
            ),
        ]

    def build_field() -> None:
        store_field(
            landing.table("sst_files"), landing.table("sst_blocks"), layout.field, as_of
        )

    species_outcomes, field_outcome = run_concurrently(
        spark,
        run_snapshot_and_footprints,
        lambda: run_stage("field", build_field, resume),
    )
    publish_outcome = run_stage(
        "publishing", lambda: publish(spark, folder, as_of), reuse=False
    )
    if not publish_outcome.succeeded:
        raise StageFailedError(f"nothing was published: {publish_outcome.error}")
    return [*species_outcomes, field_outcome, publish_outcome]


def summarise(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row of totals computed from the stored snapshot, field and published documents."""
    layout = Layout(folder)
    snapshot, field = run_concurrently(
        spark,
        lambda: read_snapshot(spark, layout.snapshot),
        lambda: read_field(spark, layout.field),
    )
    has_monthly = storage.exists(spark, f"{layout.published}/monthly")
    monthly_index = (
        published.read_monthly_index(spark, layout.published)
        if has_monthly
        else spark.range(0)
    )
    catalog = published.read_catalog(spark, layout.published)
    totals = [
        snapshot.species.selectExpr("count(*) AS curated_species"),
        catalog.selectExpr("count(*) AS published_species"),
        snapshot.species.join(catalog, "aphia_id", "left_anti").selectExpr(
            "count(*) AS species_without_cells"
        ),
        published.read_footprints(spark, layout.published).selectExpr(
            "count(*) AS footprint_rows",
            "sum(n) AS footprint_records",
            "count(DISTINCT lng, lat) AS cell_universe",
        ),
        monthly_index.selectExpr("count(*) AS species_with_frames"),
        published.read_density(spark, layout.published).selectExpr(
            "count(*) AS density_rows"
        ),
        field.values.filter(f"ym = '{field.months[0]}'").selectExpr(
            f"{len(field.months)}L AS field_months",
            "count(*) AS first_month_ocean_cells",
        ),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), totals)
    return combined.selectExpr(
        *(f"coalesce(max({column}), 0) AS {column}" for column in SUMMARY_COLUMNS)
    )
