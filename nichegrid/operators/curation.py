"""Select the species to publish: the most recorded species of each higher taxon, up to that taxon's quota."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.operators.joins import lookup
from nichegrid.operators.ranking import with_row_number, top_k_per_group
from nichegrid.settings import TAXONOMY_RANKS

IS_ACCEPTED_SPECIES = "taxon_rank = 'Species' AND taxonomic_status = 'accepted'"


def filter_accepted_marine_species(taxa: DataFrame) -> DataFrame:
    """Keep accepted species that are marine or brackish. Null flags are treated as false."""
    return taxa.filter(f"{IS_ACCEPTED_SPECIES} AND (is_marine OR is_brackish)")


def curate_checklist(entries: DataFrame, quotas: DataFrame) -> DataFrame:
    """Build the species list from checklist entries, breaking ties on record count by the service's listing order."""
    candidates = filter_accepted_marine_species(entries).selectExpr(
        "*", "coalesce(records, 0) AS records_total"
    )
    return fill_quotas(candidates, quotas, ties=["page_offset", "place"])


def curate_register(totals: DataFrame, taxa: DataFrame, quotas: DataFrame) -> DataFrame:
    """Build the species list from our own record ``totals``. A species is ranked under every taxon in its lineage."""
    species_totals = filter_accepted_marine_species(taxa).join(
        totals.withColumnRenamed("records", "records_total"), "aphia_id"
    )
    candidates = species_totals.selectExpr(
        "*", f"explode(array_distinct(array({', '.join(TAXONOMY_RANKS)}))) AS taxon"
    )
    return fill_quotas(candidates, quotas, ties=["aphia_id"])


def fill_quotas(
    candidates: DataFrame, quotas: DataFrame, ties: Sequence[str]
) -> DataFrame:
    """Select the ``top_n`` candidates per quota by ``records_total`` and return them as an ordered list.

    Duplicates and candidates with a null id are dropped after ranking, so their slots are not refilled. A species
    selected under several quotas is assigned to the one with the lowest ``priority`` value.
    """
    max_top_n, total_slots = quotas.selectExpr(
        "coalesce(max(top_n), 0)", "coalesce(sum(greatest(top_n, 0)), 0)"
    ).first()
    records_desc = F.desc("records_total")
    ranked = top_k_per_group(
        lookup(candidates, quotas, ["taxon"]),
        ["priority"],
        [records_desc, *ties],
        max_top_n,
    )
    selected = ranked.filter(
        "rank <= top_n AND aphia_id IS NOT NULL"
    ).withColumnRenamed("rank", "quota_rank")
    deduplicated = top_k_per_group(
        selected, ["aphia_id"], ["priority", "quota_rank"], 1
    )
    taxonomy_fields = ", ".join(
        f"{column} AS `{key}`" for column, key in TAXONOMY_RANKS.items()
    )
    return with_row_number(
        deduplicated,
        [records_desc, "priority", "quota_rank"],
        "list_pos",
        at_most=total_slots,
    ).selectExpr(
        "list_pos",
        "aphia_id AS taxon_id",
        "aphia_id",
        "scientific_name",
        "display_group",
        "records_total",
        f"struct({taxonomy_fields}) AS taxonomy",
    )


def build_lineage_exprs() -> list[str]:
    """Return SQL expressions that flatten the ``taxonomy`` struct into the four lineage columns."""
    return [f"taxonomy.`{key}` AS {column}" for column, key in TAXONOMY_RANKS.items()]
