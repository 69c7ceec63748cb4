"""The landing zone for upstream data, with one Parquet table per source."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from nichegrid import storage

SCHEMAS = {
    "taxa": """aphia_id bigint, parent_id bigint, accepted_id bigint, scientific_name string, taxon_rank string,
        taxonomic_status string, is_marine boolean, is_brackish boolean,
        phylum_name string, class_name string, order_name string, family_name string""",
    "taxon_quotas": "priority bigint, taxon string, display_group string, top_n int",
    "checklist_pages": "page_id bigint, taxon string, page_offset bigint, body string",
    "density_features": "feature_no bigint, feature string",
    "sst_files": "file_key string, modified_at timestamp",
    "sst_blocks": "block_id bigint, file_key string, zlev int, lat array<float>, lon array<float>, sst array<float>",
    "field_archives": "archive_id bigint, payload binary",
    "frame_checkpoints": "file_name string, body string",
}


@dataclass(frozen=True)
class Landing:
    """Reads tables from ``<folder>/<name>.parquet`` (a file or folder), unless ``elsewhere`` overrides the path."""

    spark: SparkSession
    folder: str
    elsewhere: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def table(self, name: str) -> DataFrame:
        path = storage.require_path(self.spark, self.path(name), f"table {name}")
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)
