"""Queries that publish a release from stored files only, update it incrementally and audit it before it ships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid import storage
from nichegrid.operators import counts
from nichegrid.operators.catalog import published_species
from nichegrid.operators.curation import curate_checklist
from nichegrid.plans import releases, updates
from nichegrid.plans.field import write_archive_field
from nichegrid.plans.footprints import build_species_counts, enrich_snapshot
from nichegrid.plans.layout import Layout
from nichegrid.plans.publish import publish_snapshot
from nichegrid.plans.refresh import refresh
from nichegrid.plans.species import build_snapshot, read_species
from nichegrid.plans.tiles import render_tiles
from nichegrid.queries import inputs
from nichegrid.queries.temperature import PREVIOUS_BUILD_TIMESTAMP
from nichegrid.session import run_concurrently, materialize, new_scratch_path
from nichegrid.sinks.files import write_files
from nichegrid.sinks.published import export_listing
from nichegrid.sinks.tables import write_table
from nichegrid.sources import published as documents
from nichegrid.sources.checklist import (
    deduplicate_pages,
    explode_page_entries,
    parse_pages,
)
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import PROVENANCE_FIELDS, read_records

# Release date of the baseline catalog that ``catalog_changes`` diffs against.
EARLIER_RELEASE_DATE = "2018-07-01"


def publish_from_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish from an enriched snapshot, the archived field and the landed checkpoints, then summarise each species."""
    published_dir = _release(spark, data_dir, output)

    def aggregate_totals(cells: DataFrame, prefix: str) -> DataFrame:
        agg_exprs = (
            f"count(DISTINCT lng, lat) AS {prefix}_cells",
            f"sum(n) AS {prefix}_records",
        )
        return cells.groupBy("species_id").agg(*map(F.expr, agg_exprs))

    return (
        documents.read_catalog(spark, published_dir)
        .join(
            aggregate_totals(
                documents.read_footprints(spark, published_dir), "footprint"
            ),
            "species_id",
            "left",
        )
        .join(
            aggregate_totals(
                documents.read_monthly_frames(spark, published_dir), "frame"
            ),
            "species_id",
            "left",
        )
        .selectExpr(
            "aphia_id",
            "species_id",
            "first_year",
            "last_year",
            *(
                f"sst.{statistic} AS sst_{statistic}"
                for statistic in ("mean", "p10", "p90", "amp")
            ),
            "bigint(size(array_compact(series_sst))) AS valued_months",
            "footprint_cells",
            "footprint_records",
            "has_monthly IS TRUE AS has_monthly",
            *(
                f"if(has_monthly, coalesce({column}, 0), NULL) AS {column}"
                for column in ("frame_cells", "frame_records")
            ),
        )
    )


def audit_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a release from a snapshot and check its files for inconsistencies, such as those from stale checkpoints."""
    return releases.audit_release(spark, _release(spark, data_dir, output))


def catalog_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List species added, removed or given a new id since a mid-2018 catalog built from each page's first fetch attempt."""
    output_dir = output or new_scratch_path(spark, "catalogs")
    records = inputs.records(spark, data_dir)
    pages = materialize(parse_pages(inputs.table(spark, data_dir, "checklist_pages")))

    def write_catalog(
        release_date: str, release_pages: DataFrame, release_records: DataFrame
    ) -> str:
        species = materialize(
            curate_checklist(
                explode_page_entries(release_pages),
                inputs.table(spark, data_dir, "taxon_quotas"),
            )
        )
        footprints = counts.footprints(
            counts.sightings(counts.filter_by_species(release_records, species))
        )
        export_listing(
            f"{output_dir}/{release_date}",
            published_species(species, footprints),
            release_date,
        )
        return f"{output_dir}/{release_date}/species.json"

    earlier_records = records.filter(
        f"loaded_at < TIMESTAMP '{EARLIER_RELEASE_DATE} 00:00:00Z'"
    )
    old_path, new_path = run_concurrently(
        spark,
        lambda: write_catalog(
            EARLIER_RELEASE_DATE,
            deduplicate_pages(pages, first_try=True),
            earlier_records,
        ),
        lambda: write_catalog(
            inputs.AS_OF.isoformat(), deduplicate_pages(pages), records
        ),
    )
    return releases.diff_catalogs(spark, old_path, new_path)


def update_release(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and render with the grids available in mid-2018, then apply all later grids and redelivered datasets.

    Returns the action taken on each published file, with summary statistics read back from the per-species files.
    """
    layout = Layout(output or new_scratch_path(spark, "release"))
    landing = Landing(spark, data_dir)
    (listing, blocks), earlier_listing_path = inputs.grids(
        spark, data_dir
    ), new_scratch_path(spark, "listing")
    write_table(
        listing.filter(f"modified_at < TIMESTAMP '{PREVIOUS_BUILD_TIMESTAMP}'"),
        earlier_listing_path,
    )
    refresh(
        Landing(spark, data_dir, {"sst_files": earlier_listing_path}),
        layout.folder,
        inputs.AS_OF,
    )
    render_tiles(spark, layout.field, layout.tiles)
    resync_records = read_records(
        spark, landing.path("occurrence_resyncs"), PROVENANCE_FIELDS
    )
    file_actions = updates.update_release(
        spark, layout.folder, resync_records, (listing, blocks)
    )

    catalog = documents.read_catalog(spark, layout.published)
    frames = documents.read_monthly_frames(spark, layout.published)
    frames = frames.selectExpr("*", "concat('monthly/', species_id, '.json') AS path")
    entries = documents.read_footprints(spark, layout.published).unionByName(
        frames, allowMissingColumns=True
    )
    file_stats = entries.groupBy("path", "species_id").agg(
        F.expr("count(*) AS n_entries"), F.expr("sum(n) AS n_records")
    )
    return file_actions.join(
        file_stats.join(catalog, "species_id"), "path", "left"
    ).selectExpr(
        "path",
        "action",
        "aphia_id",
        "n_entries",
        "n_records",
        "aggregate(map_values(year_counts), 0L, (so_far, n) -> so_far + n) AS year_records",
        "sst.mean AS sst_mean",
    )


def _release(spark: SparkSession, data_dir: str, output: str | None) -> str:
    """Write the snapshot, checkpoints and archived field, publish from them and return the published directory."""
    layout = Layout(output or new_scratch_path(spark, "release"))

    def write_snapshot() -> None:
        build_snapshot(Landing(spark, data_dir), layout.folder, inputs.AS_OF)
        species_counts = build_species_counts(
            inputs.records(spark, data_dir), read_species(spark, layout.species)
        )
        enrich_snapshot(spark, layout.snapshot, species_counts)

    def write_checkpoints() -> None:
        with storage.replacing(spark, layout.checkpoints) as staging_dir:
            write_files(inputs.table(spark, data_dir, "frame_checkpoints"), staging_dir)

    archives = inputs.table(spark, data_dir, "field_archives")
    run_concurrently(
        spark,
        write_snapshot,
        write_checkpoints,
        lambda: write_archive_field(archives, layout.field),
    )
    publish_snapshot(
        spark,
        layout.snapshot,
        layout.field,
        layout.checkpoints,
        inputs.AS_OF,
        layout.published,
    )
    return layout.published
