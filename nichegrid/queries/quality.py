"""Data quality checks on the occurrence dump and the outputs published from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nichegrid.operators import counts, quality
from nichegrid.plans.intake import validate_dump
from nichegrid.queries import inputs
from nichegrid.session import new_scratch_path


def validate_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dump with a validation status per row, quarantine invalid rows and count statuses per dataset."""
    output_path = f"{new_scratch_path(spark, 'validation')}/occurrences"
    return validate_dump(
        spark, inputs.get_dump_path(spark, data_dir), output_path, inputs.AS_OF
    )


def reconcile_checklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each curated species' checklist total with the record count in its monthly frames."""
    return quality.reconcile_checklist(
        *inputs.load_records_and_species(spark, data_dir)
    )


def cell_cap_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost by keeping only each taxon's 1,500 densest cells. This loss is why footprints are not capped."""
    return quality.compute_cell_cap_loss(
        counts.footprints(inputs.sightings(spark, data_dir)), cap=1500
    )


def effort_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each taxon's records are in one dataset or small area, as with tracking studies."""
    return quality.effort_bias(inputs.sightings(spark, data_dir))


def republished_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sightings that are duplicated across datasets and therefore overcounted in footprints."""
    return quality.find_cross_dataset_duplicates(inputs.records(spark, data_dir))


def dataset_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dataset's contribution to the footprints and the coverage lost if it were withdrawn."""
    return quality.compute_dataset_contributions(inputs.sightings(spark, data_dir))
