"""Queries that aggregate records by the taxon register's lineages, parent links and synonyms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import counts, taxonomy
from nichegrid.queries import inputs


def taxonomy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record, taxon and cell counts by family, order, class and phylum, with a grand total."""
    footprints = counts.footprints(inputs.sightings(spark, data_dir))
    return taxonomy.taxonomy_rollup(footprints, inputs.table(spark, data_dir, "taxa"))


def taxon_tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and accepted species in each taxon's subtree, following parent links to any depth."""
    totals = counts.count_records_per_taxon(inputs.records(spark, data_dir))
    return taxonomy.compute_subtree_totals(
        inputs.table(spark, data_dir, "taxa"), totals
    )


def resolve_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each taxon to its accepted name and compute the record count with synonyms pooled under that name."""
    totals = counts.count_records_per_taxon(inputs.records(spark, data_dir))
    return taxonomy.resolve_synonyms(inputs.table(spark, data_dir, "taxa"), totals)


def pooled_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the curated species' footprints, including records filed under their synonyms."""
    records, species = inputs.load_records_and_species(spark, data_dir)
    return taxonomy.pool_synonym_footprints(
        counts.sightings(records), species, inputs.table(spark, data_dir, "taxa")
    )
