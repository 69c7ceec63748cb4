"""Traverse the taxon register's parent and accepted-name links to any depth.

Both traversals use pointer jumping, which doubles the distance covered on each pass. A chain of length d takes about
log2(d) passes, and no pass holds more than one row per taxon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichegrid.operators import counts
from nichegrid.operators.components import connected_components
from nichegrid.operators.curation import IS_ACCEPTED_SPECIES
from nichegrid.operators.joins import lookup, materialize_with_broadcast_hint
from nichegrid.session import materialize
from nichegrid.settings import TAXONOMY_RANKS

_SUM_COLUMNS = ("total_records", "n_species")


def _with_own_records(taxa_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    return taxa_df.join(totals_df, "aphia_id", "left").selectExpr(
        "* EXCEPT (records)", "coalesce(records, 0) AS own_records"
    )


def resolve_accepted_ids(taxa_df: DataFrame) -> DataFrame:
    """Follow each taxon's ``accepted_id`` chain and return its ``outcome``, ``final_id`` and ``n_hops``."""
    is_synonym = "coalesce(accepted_id != aphia_id, false)"
    first_hop_df = lookup(
        taxa_df.filter(is_synonym).selectExpr("aphia_id", "accepted_id AS target"),
        taxa_df.selectExpr("aphia_id AS target", f"{is_synonym} AS leads_on"),
        ["target"],
        "left",
    )
    outcome_sql = "CASE WHEN leads_on IS NULL THEN 'broken' WHEN NOT leads_on THEN 'resolved' END AS outcome"
    links_df = materialize(
        first_hop_df.selectExpr("aphia_id", "target", "1 AS n_hops", outcome_sql)
    )
    max_hops = 1
    while _may_have_longer_chains(links_df, max_hops):
        next_links_df = links_df.selectExpr(
            "aphia_id AS target", "struct(target, n_hops, outcome) AS next"
        )
        advanced_df = lookup(
            links_df.filter("outcome IS NULL"), next_links_df, ["target"]
        ).selectExpr(
            "aphia_id", "next.target", "n_hops + next.n_hops AS n_hops", "next.outcome"
        )
        links_df = materialize(
            links_df.filter("outcome IS NOT NULL")
            .unionByName(advanced_df)
            .repartition("aphia_id")
        )
        max_hops *= 2
    synonyms_df = links_df.selectExpr(
        "aphia_id",
        "coalesce(outcome, 'circular') AS outcome",
        "if(outcome = 'resolved', target, NULL) AS final_id",
        "if(outcome = 'resolved', n_hops, NULL) AS n_hops",
    )
    non_synonym_exprs = (
        "aphia_id",
        "'own' AS outcome",
        "aphia_id AS final_id",
        "0 AS n_hops",
    )
    return (
        taxa_df.filter(f"NOT {is_synonym}")
        .selectExpr(*non_synonym_exprs)
        .unionByName(synonyms_df)
    )


def _may_have_longer_chains(links_df: DataFrame, max_hops: int) -> bool:
    """Return whether an unresolved chain could still terminate after more than ``max_hops`` hops.

    Any such chain passes through a taxon whose own chain is exactly ``max_hops`` long. If there is no such taxon, all
    unresolved chains lead into cycles.
    """
    any_ends_at_max_hops = f"bool_or(outcome IS NOT NULL AND n_hops = {max_hops})"
    return bool(
        links_df.selectExpr(
            f"bool_or(outcome IS NULL) AND {any_ends_at_max_hops}"
        ).first()[0]
    )


def resolve_synonyms(taxa_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Return ``resolve_accepted_ids`` with each taxon's own record count and the pooled count of its ``final_id``."""
    resolved_df = materialize(
        _with_own_records(resolve_accepted_ids(taxa_df), totals_df)
    )
    pooled_df = (
        resolved_df.filter("final_id IS NOT NULL")
        .groupBy("final_id")
        .agg(F.expr("sum(own_records) AS pooled_records"))
    )
    return lookup(resolved_df, pooled_df, ["final_id"], "left")


def compute_subtree_totals(taxa_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Count each taxon's ancestors, and the records and accepted species in its subtree, including itself."""
    parents_df = taxa_df.selectExpr("aphia_id AS parent_id", "true AS known")
    nodes_df = materialize(
        lookup(
            _with_own_records(taxa_df, totals_df), parents_df, ["parent_id"], "left"
        ).selectExpr(
            "aphia_id",
            "if(known AND parent_id != aphia_id, parent_id, NULL) AS ancestor",
            "own_records",
            "own_records AS total_records",
            f"if({IS_ACCEPTED_SPECIES}, 1L, 0L) AS n_species",
        )
    )
    aggregated_df, n_unrooted = _aggregate_subtrees(nodes_df)
    columns = ["aphia_id", "n_ancestors", "own_records", *_SUM_COLUMNS]
    rooted_df = aggregated_df.filter("ancestor IS NULL").select(*columns)
    if not n_unrooted:
        return rooted_df
    unrooted_df = nodes_df.join(
        aggregated_df.filter("ancestor IS NOT NULL").select("aphia_id"),
        "aphia_id",
        "left_semi",
    )
    return rooted_df.unionByName(
        _compute_cycle_totals(materialize(unrooted_df)).select(*columns)
    )


def _aggregate_subtrees(nodes_df: DataFrame) -> tuple[DataFrame, int]:
    """Sum subtrees. After k passes, a node includes descendants fewer than 2^k levels down and points 2^k levels up.

    Also returns the number of nodes that never reach a root; their ``ancestor`` stays set and their sums are invalid.
    """
    nodes_df = nodes_df.selectExpr(
        "*",
        "int(ancestor IS NOT NULL) AS n_ancestors",
        "coalesce(ancestor, aphia_id) AS top",
    )
    n_active = nodes_df.filter("ancestor IS NOT NULL").count()
    prev_n_active = None
    while n_active not in (0, prev_n_active):
        ancestors_df = nodes_df.selectExpr(
            "aphia_id AS ancestor", "struct(ancestor, n_ancestors, top) AS above"
        )
        active_df = nodes_df.filter("ancestor IS NOT NULL")
        advanced_df = lookup(active_df, ancestors_df, ["ancestor"]).selectExpr(
            "aphia_id",
            "own_records",
            *_SUM_COLUMNS,
            "above.ancestor",
            "above.top",
            "n_ancestors + above.n_ancestors AS n_ancestors",
        )
        contributions_df = active_df.selectExpr("ancestor AS aphia_id", *_SUM_COLUMNS)
        combined_df = (
            nodes_df.filter("ancestor IS NULL")
            .unionByName(advanced_df)
            .unionByName(contributions_df, allowMissingColumns=True)
        )
        merged_df = combined_df.groupBy("aphia_id").agg(
            *(
                (F.sum if column in _SUM_COLUMNS else F.max)(column).alias(column)
                for column in advanced_df.columns[1:]
            )
        )
        nodes_df = materialize(merged_df)
        n_active, prev_n_active = (
            nodes_df.filter("ancestor IS NOT NULL").count(),
            n_active,
        )
    return nodes_df, n_active


def _find_cycle_nodes(nodes_df: DataFrame) -> DataFrame:
    """Return the nodes on a cycle: those still referenced after any number of jumps. Every node must have a parent."""
    pointers_df = nodes_df.select("aphia_id", "ancestor")
    prev_n_referenced = None
    while True:
        referenced_df = pointers_df.selectExpr("ancestor AS aphia_id").distinct()
        n_referenced = referenced_df.count()
        if n_referenced == prev_n_referenced:
            return referenced_df
        prev_n_referenced = n_referenced
        ancestors_df = pointers_df.selectExpr(
            "aphia_id AS ancestor", "ancestor AS further"
        )
        pointers_df = materialize(
            lookup(pointers_df, ancestors_df, ["ancestor"]).selectExpr(
                "aphia_id", "further AS ancestor"
            )
        )


def _compute_cycle_totals(nodes_df: DataFrame) -> DataFrame:
    """Sum the subtrees attached to cycles. Members of a cycle are each other's ancestors and share its total."""
    cycle_edges_df = nodes_df.join(
        _find_cycle_nodes(nodes_df), "aphia_id", "left_semi"
    ).selectExpr("aphia_id AS a", "ancestor AS b")
    cycle_edges_df = materialize(cycle_edges_df)
    cycles_df = cycle_edges_df.selectExpr("a AS node").join(
        connected_components(cycle_edges_df), "node", "left"
    )
    cycles_df = materialize(
        cycles_df.selectExpr("node AS top", "coalesce(root, node) AS circle")
    )
    labelled_df = nodes_df.join(
        cycles_df.withColumnRenamed("top", "aphia_id"), "aphia_id", "left"
    )
    acyclic_df = labelled_df.withColumn(
        "ancestor", F.expr("if(circle IS NULL, ancestor, NULL)")
    ).drop("circle")
    subtrees_df, _ = _aggregate_subtrees(materialize(acyclic_df))
    cycle_subtrees_df = lookup(subtrees_df, cycles_df, ["top"])
    cycle_totals_df = (
        cycle_subtrees_df.filter("aphia_id = top")
        .groupBy("circle")
        .agg(
            F.expr("int(count(*)) AS members"),
            *(F.expr(f"sum({column}) AS circle_{column}") for column in _SUM_COLUMNS),
        )
    )
    return lookup(cycle_subtrees_df, cycle_totals_df, ["circle"]).selectExpr(
        "aphia_id",
        "n_ancestors + members - 1 AS n_ancestors",
        "own_records",
        *(
            f"if(aphia_id = top, circle_{column}, {column}) AS {column}"
            for column in _SUM_COLUMNS
        ),
    )


def taxonomy_rollup(footprints_df: DataFrame, taxa_df: DataFrame) -> DataFrame:
    """Count records, distinct taxa and distinct cells at each taxonomic ``depth``, from the grand total to families."""
    # Add one row with a null cell per taxon, so taxa can use a plain count and only cells need a distinct count.
    taxon_totals_df = footprints_df.groupBy("aphia_id").agg(F.expr("sum(n) AS records"))
    combined_df = footprints_df.unionByName(taxon_totals_df, allowMissingColumns=True)
    with_ranks_df = lookup(
        combined_df, taxa_df.select("aphia_id", *TAXONOMY_RANKS), ["aphia_id"], "left"
    )
    rollup_df = with_ranks_df.rollup(*TAXONOMY_RANKS).agg(
        F.expr(f"{len(TAXONOMY_RANKS)} - bit_count(grouping_id()) AS depth"),
        F.expr("sum(n) AS n_records"),
        F.expr("count(records) AS n_taxa"),
        F.expr("count(DISTINCT lng, lat) AS n_cells"),
    )
    return rollup_df.select("depth", *TAXONOMY_RANKS, "n_records", "n_taxa", "n_cells")


def pool_synonym_footprints(
    sightings_df: DataFrame, species_df: DataFrame, taxa_df: DataFrame
) -> DataFrame:
    """Return the footprints of the listed species, including the records filed under their synonyms.

    ``n_synonym`` is the part of ``n`` that comes from synonyms. A listed species keeps its own records even if the
    register marks it as a synonym.
    """
    listed_df = species_df.selectExpr("aphia_id", "aphia_id AS final_id")
    unlisted_df = (
        resolve_accepted_ids(taxa_df)
        .select("aphia_id", "final_id")
        .join(listed_df.drop("final_id"), "aphia_id", "left_anti")
    )
    id_mapping_df = materialize_with_broadcast_hint(
        listed_df.unionByName(
            lookup(unlisted_df, listed_df.drop("aphia_id"), ["final_id"], "left_semi")
        )
    )
    cells_df = lookup(
        counts.footprints(counts.filter_by_species(sightings_df, id_mapping_df)),
        id_mapping_df,
        ["aphia_id"],
    )
    pooled_df = cells_df.groupBy("final_id", "lng", "lat").agg(
        F.expr("sum(n) AS n"), F.expr("sum(if(aphia_id = final_id, 0, n)) AS n_synonym")
    )
    return pooled_df.withColumnRenamed("final_id", "aphia_id")
