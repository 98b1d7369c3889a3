"""Entity resolution for company ids and names across renames and re-registrations.

The groups are connected components, found with the alternating large-star and small-star steps of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations
grows with the logarithm of the longest chain, and no iteration increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarterbook.functions.sql import aliased_columns
from quarterbook.operators.joins import Lookup, join_lookup, build_sized_lookup
from quarterbook.sources.workspace import ScratchFolder


def find_connected_components(edges: DataFrame, scratch: ScratchFolder) -> Lookup:
    """Map each non-root node to the smallest node in its component, given (node, parent) edges with parent < node."""
    # No intermediate table has more rows than the initial edges, so one size check covers all iterations.
    edges, is_small = build_sized_lookup(scratch.keep(edges))
    while True:
        neighbourhoods = scratch.keep(_summarise_neighbourhoods(edges))
        if neighbourhoods.filter("unsettled").isEmpty():
            return Lookup(edges, is_small)
        edges = scratch.keep(
            _small_star(_large_star(edges, neighbourhoods, is_small), is_small)
        )


def _summarise_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each non-root node's smallest parent, flagging the node as `unsettled` if it is not yet a leaf."""
    endpoints = edges.selectExpr(
        "inline(array(struct(node, parent), struct(parent AS node, NULL AS parent)))"
    )
    summary = endpoints.groupBy("node").agg(
        *aliased_columns(lowest="min(parent)", unsettled="count(*) > 1")
    )
    return summary.filter("lowest IS NOT NULL")


def _large_star(
    edges: DataFrame, neighbourhoods: DataFrame, is_small: bool
) -> DataFrame:
    """Repoint each edge to its parent's smallest parent, if there is one."""
    grandparents = Lookup(
        neighbourhoods.selectExpr("node AS parent", "lowest"), is_small
    )
    return join_lookup(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges: DataFrame, is_small: bool) -> DataFrame:
    """Connect each node and its other parents to the node's smallest parent."""
    min_parents = Lookup(
        edges.groupBy("node").agg(*aliased_columns(lowest="min(parent)")), is_small
    )
    edge_columns = aliased_columns(
        node="IF(parent = lowest, node, parent)", parent="lowest"
    )
    return join_lookup(edges, min_parents, ["node"]).select(*edge_columns).distinct()


def assign_identity_groups(company_records: DataFrame) -> DataFrame:
    """Group distinct (company_id, company_name) pairs that are transitively connected by a shared id or name.

    `group_id` is the group's smallest id. Ids that share a name are linked only to the smallest of
    them, so the edge count grows linearly rather than quadratically with the number of ids per name.
    """
    scratch = ScratchFolder(company_records.sparkSession)
    distinct_pairs = (
        company_records.filter("company_name != ''")
        .select("company_id", "company_name")
        .distinct()
    )
    # Names and groups never outnumber pairs, so this size check also covers their lookups.
    pairs, is_small = build_sized_lookup(scratch.keep(distinct_pairs))
    min_ids = Lookup(
        pairs.groupBy("company_name").agg(*aliased_columns(first_id="min(company_id)")),
        is_small,
    )
    pairs_with_min_id = join_lookup(pairs, min_ids, ["company_name"]).selectExpr(
        "*", "company_id AS node"
    )

    edges = (
        pairs_with_min_id.filter("first_id < node")
        .selectExpr("node", "first_id AS parent")
        .distinct()
    )
    pairs_with_root = join_lookup(
        pairs_with_min_id, find_connected_components(edges, scratch), ["node"], "left"
    )
    grouped = scratch.keep(
        pairs_with_root.select(
            *pairs.columns,
            "first_id",
            *aliased_columns(group_id="coalesce(parent, node)"),
        )
    )

    count_columns = aliased_columns(
        id_count="count(DISTINCT company_id)",
        name_count="count_if(company_id = first_id)",
    )
    return join_lookup(
        grouped,
        Lookup(grouped.groupBy("group_id").agg(*count_columns), is_small),
        ["group_id"],
    ).drop("first_id")
