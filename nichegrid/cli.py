"""Build and publish species footprints, a monthly sea-temperature field and thermal niches."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from nichegrid import storage
from nichegrid.errors import NicheGridError
from nichegrid.functions.dates import month_range
from nichegrid.plans import (
    checkpoints,
    field,
    footprints,
    intake,
    publish,
    refresh,
    releases,
    species,
    subset,
    tiles,
)
from nichegrid.plans.layout import Layout
from nichegrid.plans.migration import DataFolder, migrate_data_folder
from nichegrid.plans.regions import write_checklists
from nichegrid.plans.resync import FootprintStore
from nichegrid.plans.updates import update_release
from nichegrid.queries.directory import get_all_queries
from nichegrid.session import build_session, scratch_scope
from nichegrid.settings import DAY_STRIDE, START_MONTH, START_YEAR
from nichegrid.sinks.tables import write_table
from nichegrid.sources import archives, grids
from nichegrid.sources.density import read_feature_collection
from nichegrid.sources.landing import Landing
from nichegrid.sources.occurrences import PROVENANCE_FIELDS, read_records
from nichegrid.sources.snapshot import read_snapshot
from nichegrid.streaming import jobs
from nichegrid.streaming.arrivals import FILES_PER_BATCH, Arrivals

DECODERS = {"netcdf": grids.decode_netcdf, "npz": grids.decode_npz}
STREAMS = ("footprints", "monthly-field", "daily-intake", "new-cells", "sighting-sst")


def _land(landing: Landing, out: Layout, args: Namespace) -> None:
    """Turn taxon_quotas.csv, checklist/, density.json, daily/ and archives/ into the tables of a landing folder."""
    print(
        "landed:",
        ", ".join(
            intake.ingest_files(
                landing.spark, landing.folder, out.folder, DECODERS[args.grids]
            )
        ),
    )


def _refresh(landing: Landing, out: Layout, args: Namespace) -> None:
    """Run the snapshot, footprints, field and publish jobs; publish the existing outputs if an upstream job fails."""
    for result in refresh.refresh(
        landing, out.folder, args.as_of, args.resume, args.from_dump
    ):
        print(
            f"{result.stage:<12}{result.status:<8}{result.seconds:8.1f} s  {result.error or ''}"
        )


def _snapshot(landing: Landing, out: Layout, args: Namespace) -> None:
    """Build the snapshot from the curated species list and the background density layer."""
    species.build_snapshot(
        landing, out.folder, args.as_of, args.start_year, args.from_dump
    )


def _footprints(landing: Landing, out: Layout, _: Namespace) -> None:
    """Aggregate occurrences of the snapshot's species into count tables, an enriched snapshot and monthly checkpoints."""
    footprints.refresh_footprints(
        landing.spark, landing.path("occurrences"), out.folder
    )


def _field(landing: Landing, out: Layout, args: Namespace) -> None:
    """Average the daily grids into the monthly temperature field."""
    job = field.update_field if args.update else field.store_field
    files_df = landing.table("sst_files")
    blocks_df = landing.table("sst_blocks")
    report = job(
        files_df, blocks_df, out.field, args.as_of, args.start_month, args.stride
    )
    print(
        f"months written: {len(report.written)}; skipped: {', '.join(report.skipped) or 'none'}"
    )


def _archive_field(landing: Landing, out: Layout, args: Namespace) -> None:
    """Store one .npz archive of monthly grids, or a folder of them, as the temperature field."""
    payloads = archives.read_archive_files(
        landing.spark,
        storage.require_path(landing.spark, args.archives, "the archives"),
    )
    print(
        f"months written: {len(field.write_archive_field(payloads, out.field).written)}"
    )


def _publish_snapshot(landing: Landing, out: Layout, args: Namespace) -> None:
    """Publish documents from an enriched snapshot, a field and checkpoints at the given paths."""
    input_paths = (
        args.snapshot or out.snapshot,
        args.field or out.field,
        args.checkpoints or out.checkpoints,
    )
    publish.publish_snapshot(landing.spark, *input_paths, args.as_of, out.published)


def _migrate(landing: Landing, out: Layout, args: Namespace) -> None:
    """Migrate the snapshot file, temperature archive and checkpoints of a single-machine data folder."""
    source = DataFolder.at(
        landing.spark,
        args.data,
        args.snapshot_file,
        args.archive_file,
        args.checkpoint_folder,
    )
    report = migrate_data_folder(landing.spark, source, out.folder)
    print(
        f"species: {report.species}; months: {len(report.months)}; checkpoints skipped: {report.skipped_checkpoints}"
    )


def _update(landing: Landing, out: Layout, args: Namespace) -> None:
    """Incrementally update the published files from redelivered datasets and daily grids, and list the files to deploy."""
    spark = landing.spark
    resyncs_path = landing.path("occurrence_resyncs")
    resyncs_df = None
    sst_tables = None
    storage.require_path(spark, landing.folder, "the landing folder")
    if storage.exists(spark, resyncs_path):
        resyncs_df = read_records(spark, resyncs_path, PROVENANCE_FIELDS)
    if storage.exists(spark, landing.path("sst_files")):
        sst_tables = landing.table("sst_files"), landing.table("sst_blocks")
    update_release(spark, out.folder, resyncs_df, sst_tables, args.extend_to).groupBy(
        "action"
    ).count().show()


def _checklists(landing: Landing, out: Layout, args: Namespace) -> None:
    """Write a checklist of the taxa recorded inside each polygon or multipolygon of a GeoJSON file."""
    spark = landing.spark
    output_dir = f"{out.folder}/regions"
    features_df = read_feature_collection(
        spark, storage.require_path(spark, args.regions, "the regions")
    )
    records_df = read_records(spark, landing.path("occurrences"), ["dataset_id"])
    write_checklists(
        records_df, features_df, landing.table("taxa"), output_dir, multipolygons=True
    ).show(10)


def _audit(landing: Landing, out: Layout, args: Namespace) -> None:
    """Check a published catalog and its per-species files for consistency, and write the result of each check."""
    audit_df = releases.audit_release(landing.spark, args.published or out.published)
    write_table(audit_df, f"{out.folder}/audit").groupBy("verdict").count().show()


def _changes(landing: Landing, out: Layout, args: Namespace) -> None:
    """Diff the published catalog against an earlier one; write the species that were added, removed or changed id."""
    changes_df = releases.diff_catalogs(
        landing.spark, args.since, f"{args.published or out.published}/species.json"
    )
    write_table(changes_df, f"{out.folder}/changes").groupBy("status").count().show()


def _expired(landing: Landing, out: Layout, args: Namespace) -> None:
    """List superseded output versions beyond the retention limit, for a retention job to delete."""
    print(*storage.list_expired_outputs(landing.spark, out.folder, args.keep), sep="\n")


def _publish(landing: Landing, out: Layout, args: Namespace) -> None:
    """Join the stored footprints to the stored field; write the catalog table and the published documents."""
    publish.publish(landing.spark, out.folder, args.as_of)


def _summary(landing: Landing, out: Layout, _: Namespace) -> None:
    """Print summary counts for the published outputs."""
    for name, value in (
        refresh.summarise(landing.spark, out.folder).first().asDict().items()
    ):
        print(f"{name:<26}{value:>15,}")


def _tiles(landing: Landing, out: Layout, args: Namespace) -> None:
    """Render the stored field as Web-Mercator images."""
    tiles.render_tiles(landing.spark, out.field, out.tiles, args.width, args.height)


def _resume_checkpoints(landing: Landing, out: Layout, _: Namespace) -> None:
    """Repair the checkpoint folder from the stored counts, keeping files that are already complete."""
    snapshot = read_snapshot(landing.spark, out.snapshot)
    counts = footprints.read_counts(landing.spark, out.counts)
    actions_df = checkpoints.resume_checkpoints(
        out.checkpoints, counts.monthly_cells, snapshot.species, snapshot.start_year
    )
    actions_df.groupBy("action").count().show()


def _subset(landing: Landing, out: Layout, _: Namespace) -> None:
    """Extract the records of the snapshot's species into a flat table, unless it is already up to date."""
    species_df = species.read_species(landing.spark, out.snapshot)
    was_built = subset.extract_subset(
        landing.spark, landing.path("occurrences"), species_df, f"{out.folder}/subset"
    )
    print("subset", "built" if was_built else "reused")


def _validate(landing: Landing, out: Layout, args: Namespace) -> None:
    """Validate the dump and write each row with its validation result, quarantining unusable rows."""
    summary_df = intake.validate_dump(
        landing.spark,
        landing.path("occurrences"),
        f"{out.folder}/validated",
        args.as_of,
    )
    summary_df.groupBy("verdict", "quarantined").sum("n").show()


def _resync(landing: Landing, out: Layout, _: Namespace) -> None:
    """Apply redelivered datasets to the stored footprints of all taxa."""
    store = FootprintStore(landing.spark, f"{out.folder}/all_footprints")
    store.load(
        read_records(landing.spark, landing.path("occurrences"), PROVENANCE_FIELDS)
    )
    changes_df = store.apply(
        read_records(
            landing.spark, landing.path("occurrence_resyncs"), PROVENANCE_FIELDS
        )
    )
    changes_df.groupBy("action").count().show()


def _stream(landing: Landing, out: Layout, args: Namespace) -> None:
    """Process the files that have arrived since this streaming job last ran."""
    spark = landing.spark
    output_dir = f"{out.folder}/streams/{args.stream}"
    make_dump_source = partial(
        Arrivals.of_dump, spark, landing.path("occurrences"), args.files_per_batch
    )
    if args.stream == "footprints":
        result_df = jobs.track_footprints(make_dump_source(), output_dir)
    elif args.stream == "daily-intake":
        result_df = jobs.track_daily_intake(make_dump_source(), output_dir)
    elif args.stream == "new-cells":
        result_df = jobs.track_new_cells(
            make_dump_source(), species.read_species(spark, out.snapshot), output_dir
        )
    elif args.stream == "sighting-sst":
        temperatures = field.read_field(spark, out.field)
        result_df = jobs.track_sighting_temperatures(
            make_dump_source(), temperatures, START_YEAR, args.as_of.year, output_dir
        )
    else:
        block_source = Arrivals.of_blocks(
            spark, landing.path("sst_blocks"), args.files_per_batch
        )
        months = month_range(START_MONTH, args.as_of)
        result_df = jobs.track_monthly_means(
            block_source, landing.table("sst_files"), months, output_dir
        )
    if args.export:
        write_table(result_df, f"{output_dir}/result")


def _query(landing: Landing, out: Layout, args: Namespace) -> None:
    """Run a predefined query. The result is written to <name> and any side outputs to <name>_outputs."""
    query = get_all_queries()[args.query]
    output_path = f"{out.folder}/{args.query}"
    if "output" in inspect.signature(query).parameters:
        query = partial(query, output=f"{output_path}_outputs")
    write_table(query(landing.spark, landing.folder), output_path).show(10)


def positive(text: str) -> int:
    if int(text) < 1:
        raise ValueError(text)
    return int(text)


def month(text: str) -> str:
    return f"{datetime.strptime(text, '%Y-%m'):%Y-%m}"


def build_parser() -> argparse.ArgumentParser:
    options = {
        "--input": {"required": True, "help": "folder of landed tables"},
        "--as-of": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "last day covered (default: today)",
        },
        "--start-year": {
            "type": int,
            "default": START_YEAR,
            "help": "first year of annual counts and frames",
        },
        "--start-month": {
            "type": month,
            "default": START_MONTH,
            "help": "first month of the field, as YYYY-MM",
        },
        "--stride": {
            "type": positive,
            "default": DAY_STRIDE,
            "help": "average every n-th daily grid",
        },
        "--update": {
            "action": "store_true",
            "help": "rewrite only the months whose sampled files changed",
        },
        "--resume": {
            "action": "store_true",
            "help": "reuse the stages that succeeded in the last run",
        },
        "--from-dump": {
            "action": "store_true",
            "help": "take list and backdrop from the dump, not from the service",
        },
        "--width": {"type": positive, "default": tiles.TILE_SIZE, "help": "in pixels"},
        "--height": {"type": positive, "default": tiles.TILE_SIZE, "help": "in pixels"},
        "--grids": {
            "choices": DECODERS,
            "default": "netcdf",
            "help": "format of the daily grid files",
        },
        "--files-per-batch": {
            "type": positive,
            "default": FILES_PER_BATCH,
            "help": "most files in one micro-batch",
        },
        "--export": {
            "action": "store_true",
            "help": "also store the result so far as one plain Parquet table",
        },
        "--archives": {"required": True, "help": "a .npz file or a folder of them"},
        "--data": {
            "required": True,
            "help": "the data folder to take over, which is only read",
        },
        "--snapshot-file": {"help": "default: the data folder's one .json file"},
        "--archive-file": {"help": "default: the data folder's one .npz file"},
        "--checkpoint-folder": {
            "help": "default: the data folder's one folder of .json files, if it has one"
        },
        "--extend-to": {
            "type": date.fromisoformat,
            "help": "a new last day covered (default: that of the release)",
        },
        "--regions": {"required": True, "help": "a GeoJSON FeatureCollection"},
        "--since": {"required": True, "help": "the earlier species.json"},
        "--keep": {
            "type": int,
            "default": 1,
            "help": "replaced versions of each output to keep (default: 1)",
        },
        **{
            f"--{name}": {
                "help": f"the {name} folder (default: the one under --output)"
            }
            for name in ("snapshot", "field", "checkpoints", "published")
        },
        "stream": {"choices": STREAMS},
        "query": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
    }
    commands: dict[Callable, tuple[str, ...]] = {
        _land: ("--input", "--grids"),
        _refresh: ("--input", "--as-of", "--resume", "--from-dump"),
        _snapshot: ("--input", "--as-of", "--start-year", "--from-dump"),
        _footprints: ("--input",),
        _field: ("--input", "--as-of", "--start-month", "--stride", "--update"),
        _archive_field: ("--archives",),
        _publish: ("--as-of",),
        _publish_snapshot: ("--snapshot", "--field", "--checkpoints", "--as-of"),
        _migrate: (
            "--data",
            "--snapshot-file",
            "--archive-file",
            "--checkpoint-folder",
        ),
        _update: ("--input", "--extend-to"),
        _checklists: ("--input", "--regions"),
        _audit: ("--published",),
        _changes: ("--since", "--published"),
        _expired: ("--keep",),
        _summary: (),
        _tiles: ("--width", "--height"),
        _resume_checkpoints: (),
        _subset: ("--input",),
        _validate: ("--input", "--as-of"),
        _resync: ("--input",),
        _stream: ("stream", "--input", "--as-of", "--files-per-batch", "--export"),
        _query: ("query", "--input"),
    }
    parser = argparse.ArgumentParser(prog="nichegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, option_names in commands.items():
        name = job.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job, input="")
        subparser.add_argument(
            "--output",
            required=True,
            help="folder in which the jobs keep their outputs",
        )
        for option in option_names:
            subparser.add_argument(option, **options[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("nichegrid").setLevel(logging.INFO)
    try:
        spark = build_session()
        storage.recover_pending_swaps(spark, args.output)
        with scratch_scope(spark):
            args.job(Landing(spark, args.input), Layout(args.output), args)
    except NicheGridError as error:
        print(f"nichegrid: {error}", file=sys.stderr)
        return 1
    return 0
