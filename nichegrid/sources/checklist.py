"""Read and parse paginated responses saved from the species checklist service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nichegrid.functions.jsontext import lenient_cast_sql
from nichegrid.operators.ranking import with_running_total, top_k_per_group
from nichegrid.session import materialize
from nichegrid.sources.documents import with_parsed_document

# Checklist entry fields: output column -> (source JSON key, SQL type).
ENTRY_FIELDS = {
    "aphia_id": ("taxonID", "bigint"),
    "scientific_name": ("scientificName", "string"),
    "taxon_rank": ("taxonRank", "string"),
    "taxonomic_status": ("taxonomicStatus", "string"),
    "is_marine": ("is_marine", "boolean"),
    "is_brackish": ("is_brackish", "boolean"),
    "records": ("records", "bigint"),
    "phylum_name": ("phylum", "string"),
    "class_name": ("class", "string"),
    "order_name": ("order", "string"),
    "family_name": ("family", "string"),
}
# Parse fields as strings and cast them later, so that a single type mismatch does not invalidate the whole page.
PAGE_SCHEMA = f"results: array<struct<{', '.join(f'`{key}`: string' for key, _ in ENTRY_FIELDS.values())}>>"

_OFFSETS_PER_BUCKET = 50_000


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read pages saved as ``taxon=<name>/skip=<offset>/*.json``.

    ``page_id`` is the file modification time, which distinguishes a retry from the first attempt.
    """
    reader = spark.read.schema("value string, taxon string, skip bigint")
    return reader.text(folder, wholetext=True, pathGlobFilter="*.json").selectExpr(
        "unix_micros(_metadata.file_modification_time) AS page_id",
        "taxon",
        "skip AS page_offset",
        "value AS body",
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its parsed ``results``, or null if the page is unreadable."""
    return with_parsed_document(pages, "body", PAGE_SCHEMA).select(
        "page_id", "taxon", "page_offset", "document.results"
    )


def unreadable_pages(parsed: DataFrame) -> DataFrame:
    """Return the pages to retry: those that are missing, truncated or not a checklist response."""
    return parsed.filter("results IS NULL").drop("results")


def deduplicate_pages(parsed: DataFrame, first_try: bool = False) -> DataFrame:
    """Keep the latest readable page per taxon and offset, or the earliest if ``first_try`` is set."""
    readable = parsed.filter("results IS NOT NULL")
    sort_order = F.asc if first_try else F.desc
    return top_k_per_group(
        readable, ["taxon", "page_offset"], [sort_order("page_id")], 1
    ).drop("rank")


def explode_page_entries(pages: DataFrame, *carry_cols: str) -> DataFrame:
    """Explode pages into one row per entry. ``page_offset`` and ``place`` define the order within a ``taxon``."""
    casts = (
        f"{lenient_cast_sql(f'entry.`{key}`', dtype)} AS {name}"
        for name, (key, dtype) in ENTRY_FIELDS.items()
    )
    entries = pages.selectExpr(
        "taxon", "page_offset", *carry_cols, "posexplode(results) AS (place, entry)"
    )
    return entries.selectExpr("taxon", "page_offset", "place", *carry_cols, *casts)


def index_page_entries(pages: DataFrame) -> DataFrame:
    """Return the entries with ``pos``, their index within the taxon. Only pages need sorting, not entries."""
    bucket = F.expr(f"page_offset DIV {_OFFSETS_PER_BUCKET}")
    indexed_pages = with_running_total(
        materialize(pages), ["taxon"], bucket, ["page_offset"], "size(results)"
    )
    return explode_page_entries(indexed_pages, "before").selectExpr(
        "taxon", "before + place AS pos", *ENTRY_FIELDS
    )
