"""Build the density backdrop: record counts for all species on a coarse grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.geo import (
    COARSE_CELLS_PER_AXIS,
    bbox_centre,
    coarse_cell_centre,
    is_valid_coordinate,
)
from nichegrid.functions.numbers import round_finite
from nichegrid.operators.counts import NOT_DROPPED
from nichegrid.operators.dictionary import CENTRE_DECIMALS
from nichegrid.operators.ranking import with_row_number


def build_density_backdrop(features: DataFrame) -> DataFrame:
    """Return the centre and count of each feature with a non-empty ring and records, with ``pos`` in feature order."""
    centres = features.filter("n != 0 AND size(ring) > 0").select(
        "feature_no",
        "n",
        bbox_centre("ring", 0).alias("lng"),
        bbox_centre("ring", 1).alias("lat"),
    )
    numbered = with_row_number(centres, ["feature_no"], "pos")
    return numbered.select(
        "pos",
        *(round_finite(axis, CENTRE_DECIMALS).alias(axis) for axis in ("lng", "lat")),
        "n",
    )


def density_grid(records: DataFrame) -> DataFrame:
    """Compute the density backdrop from the record dump, with ``pos`` in descending order of count."""
    valid_records = records.filter(NOT_DROPPED).filter(is_valid_coordinate())
    by_cell = valid_records.groupBy(
        coarse_cell_centre("lng", 180).alias("lng"),
        coarse_cell_centre("lat", 90).alias("lat"),
    )
    return with_row_number(
        by_cell.agg(F.expr("count(*) AS n")),
        [F.desc("n"), "lng", "lat"],
        "pos",
        COARSE_CELLS_PER_AXIS**2,
    )
