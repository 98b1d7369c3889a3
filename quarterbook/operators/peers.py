"""Batch comparison of the latest metrics for pairs of companies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, struct, when

from quarterbook.functions.sql import aliased_columns, quoted, explode_records
from quarterbook.operators.companies import get_latest_rows
from quarterbook.operators.company_analysis import display, compute_statement_metrics
from quarterbook.operators.joins import Lookup, join_lookup, build_sized_lookup
from quarterbook.sources.workspace import materialise

COMPARISON_METRICS = (
    "report_period",
    "fiscal_label",
    "revenue",
    "gross_margin_pct",
    "ebitda_margin_pct",
    "net_margin_pct",
    "total_assets",
    "total_liabilities",
    "equity",
    "debt_to_equity",
    "fcf_conversion_pct",
)


def compare(
    kpis: DataFrame, requests: DataFrame, preferred_peers: Sequence[str] = ()
) -> DataFrame:
    """Return one row per request (request_id, focus_name, peer_name) and comparison metric.

    If the peer is null, unknown or the focus company itself, fall back to the first other company in
    `preferred_peers`, then to the first by name. Requests for an unknown focus company are dropped.
    """
    latest = get_latest_rows(
        kpis, [name for name in kpis.columns if name != "company_name"]
    )
    string_columns = aliased_columns(
        {metric: f"string({metric})" for metric in COMPARISON_METRICS}
    )
    company_metrics, is_small = build_sized_lookup(
        materialise(
            display(compute_statement_metrics(latest)).select(
                "company_name", *string_columns
            )
        )
    )

    # Only two default peers are needed: the second is used when the first is the focus company.
    sort_key = struct(
        *(col("company_name") != name for name in preferred_peers), "company_name"
    )
    top_candidates = (
        company_metrics.select(
            sort_key.alias("preference"), *aliased_columns(peer="struct(*)")
        )
        .orderBy("preference")
        .limit(2)
    )
    default_peers = top_candidates.selectExpr(
        "sort_array(collect_list(struct(preference, peer))).peer"
    ).scalar()

    focus_lookup = Lookup(
        company_metrics.selectExpr("company_name AS focus_name", "struct(*) AS focus"),
        is_small,
    )
    peer_lookup = Lookup(
        company_metrics.selectExpr(
            "company_name AS peer_name", "struct(*) AS requested"
        ),
        is_small,
    )
    candidates = [col("requested"), get(default_peers, 0), get(default_peers, 1)]
    peer = coalesce(
        *(
            when(candidate["company_name"] != col("focus_name"), candidate)
            for candidate in candidates
        )
    )
    requests_with_focus = join_lookup(requests, focus_lookup, ["focus_name"])
    pairs = join_lookup(
        requests_with_focus,
        peer_lookup,
        ["peer_name"],
        "left",
        counts=requests.groupBy("peer_name").count(),
    )
    unpivot_expr = explode_records(
        {
            "metric": quoted(name),
            "focus_value": f"focus.{name}",
            "peer_value": f"peer.{name}",
        }
        for name in COMPARISON_METRICS
    )
    resolved_peer_name = aliased_columns(peer_name="peer.company_name")
    resolved_pairs = pairs.withColumn("peer", peer).filter("peer IS NOT NULL")
    comparisons = resolved_pairs.select(
        "request_id", "focus_name", *resolved_peer_name, unpivot_expr
    )
    return comparisons.select(
        "request_id", "metric", "focus_name", "peer_name", "focus_value", "peer_value"
    )
