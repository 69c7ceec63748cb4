"""Dictionary-encode cell coordinates as dense ids, assigned in order of first occurrence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.functions.dates import month_index
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.operators.ranking import with_row_number

# Cell centres that match to this many decimal places are treated as the same cell.
CENTRE_DECIMALS = 4


def build_cell_dictionary(
    df: DataFrame, order_by: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct cell with its ``cell_id``, minimum sort key (``first_visit``) and row count (``visits``).

    ``order_by`` lists the SQL expressions that define the row order. Ids start from 0 in each ``within`` group.
    """
    cells = df.groupBy(*within, "lng", "lat").agg(
        F.expr(f"min(struct({', '.join(order_by)})) AS first_visit"),
        F.expr("count(*) AS visits"),
    )
    numbered = with_row_number(cells, [*within, "first_visit", "lng", "lat"], "cell_id")
    if not within:
        return numbered
    group_offsets = materialize_with_broadcast_hint(
        numbered.groupBy(*within).agg(F.expr("min(cell_id) AS first_id"))
    )
    return (
        lookup(numbered, group_offsets, within)
        .withColumn("cell_id", F.expr("cell_id - first_id"))
        .drop("first_id")
    )


def encode_cells(
    df: DataFrame, dictionary: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's ``cell_id`` from the dictionary."""
    join_keys = [*within, "lng", "lat"]
    return lookup(df, dictionary.select(*join_keys, "cell_id"), join_keys)


def build_shared_dictionary(footprints: DataFrame) -> DataFrame:
    """Build a single dictionary for all taxa, ordering cells by taxon id and then by descending count."""
    return build_cell_dictionary(footprints, ["aphia_id", "-n"]).selectExpr(
        "lng",
        "lat",
        "cell_id",
        "first_visit.aphia_id AS first_aphia_id",
        "visits AS n_taxa",
    )


def build_frame_dictionaries(
    monthly_cells: DataFrame, species_col: str = "aphia_id"
) -> DataFrame:
    """Build one dictionary per species, shared by all of its frames.

    Frames are ordered by their minimum ``(lng, lat)`` and then by date, and cells within a frame by descending count.
    """
    frames = monthly_cells.groupBy(species_col, "ym").agg(
        F.expr("min(struct(lng, lat)) AS corner")
    )
    cells = lookup(
        monthly_cells,
        materialize_with_broadcast_hint(
            frames.withColumn("month_no", month_index("ym"))
        ),
        [species_col, "ym"],
    )
    return build_cell_dictionary(
        cells, ["corner.lng", "corner.lat", "month_no", "-n"], within=[species_col]
    )
