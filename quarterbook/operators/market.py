"""Market page datasets: quarterly metrics, metric changes, stability and leaderboards.

Periods are averaged per quarter before any window function runs, so each company contributes at most
four rows a year to a window. Metrics stay in wide format for the windows and are unpivoted afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from quarterbook.functions.arithmetic import clamp, finite_or_default, percent_change
from quarterbook.functions.finance import FREE_CASH_FLOW, KPI_PRESENCE_MASK, RATIOS
from quarterbook.functions.formatting import compact_money, multiple, percentage
from quarterbook.functions.names import short_name
from quarterbook.functions.sql import (
    first_matching_name,
    aliased_columns,
    quoted,
    quoted_list,
    explode_records,
)
from quarterbook.operators.companies import (
    filter_eligible_rows,
    get_ineligible_companies,
    is_eligible,
)
from quarterbook.operators.ranking import top_n_per_group
from quarterbook.sources.literals import create_local_df
from quarterbook.sources.workspace import materialise

# Maps a metric name to the SQL expression for the company's value in an earlier quarter.
LookBack = Callable[[str], str]

_AMOUNTS = (
    "revenue",
    "gross_profit",
    "ebitda",
    "net_income",
    "total_assets",
    "total_liabilities",
    "equity",
)
METRICS = {
    **{name: name for name in _AMOUNTS},
    "ocf": "operating_cash_flow",
    "fcf": FREE_CASH_FLOW,
    **{name: finite_or_default(formula) for name, formula in RATIOS.items()},
}

RANKING_METRICS = (
    "revenue",
    "gross_margin_pct",
    "net_margin_pct",
    "ebitda_margin_pct",
    "roa_pct",
    "ocf",
    "fcf",
    "debt_to_equity",
)

# Size metrics, which are neither good nor bad in themselves.
_NEUTRAL_METRICS = ("revenue", "total_assets", "total_liabilities", "equity")

TRAILING_QUARTERS = 4
LEADERBOARD_SIZE = 10

# Revenue uses percent change, which is not meaningful on a tiny base. Other metrics use the difference.
_REVENUE_GROWTH = clamp(percent_change("current_value", "prior_value"), "-999D", "999D")
_DELTA = f"IF(metric = 'revenue', IF(abs(prior_value) > 1e3, {_REVENUE_GROWTH}, NULL), current_value - prior_value)"

# Near-zero metrics are effectively absent and should not count as stable.
_IS_MATERIAL = "mean_abs > IF(metric = 'revenue', 1e5, 1e-2)"

# Quarters are numbered from the start of year 0, so that consecutive ones differ by 1.
_QUARTER_NO = "(year(report_period) * 4 + quarter(report_period) - 1)"
_COMPANY_WINDOW = "PARTITION BY company_name ORDER BY quarter_no"

_LATEST = "latest"


def _quarter_label_expr(quarter_no: str) -> str:
    return f"concat({quarter_no} DIV 4, 'Q', {quarter_no} % 4 + 1)"


def parse_quarter_number(label: str) -> int:
    """Parse a label such as '2022Q3' into a sequential quarter number."""
    match = re.fullmatch(r"([0-9]+)[qQ]([1-4])", label)
    if not match:
        raise ValueError(f"{label!r} is not a quarter like '2022Q3'")
    return int(match[1]) * 4 + int(match[2]) - 1


def metrics(kpis: DataFrame) -> DataFrame:
    """Return the calendar quarter and the 14 market metrics for each eligible company and period."""
    columns = aliased_columns(quarter_label=_quarter_label_expr(_QUARTER_NO), **METRICS)
    return filter_eligible_rows(kpis).select("company_name", "report_period", *columns)


def _aggregate_snapshot(
    kpis: DataFrame, excluded: DataFrame | None = None
) -> DataFrame:
    """Average metrics by company and quarter, omitting `excluded` companies (by default, those ineligible in `kpis`)."""
    agg_exprs = {
        "period_count": "count(*)",
        **{name: f"avg({formula})" for name, formula in METRICS.items()},
    }
    filtered = kpis.filter("company_name IS NOT NULL AND report_period IS NOT NULL")
    filtered = filtered.join(
        get_ineligible_companies(kpis) if excluded is None else excluded,
        "company_name",
        "left_anti",
    )
    quarterly = filtered.groupBy(
        "company_name", *aliased_columns(quarter_no=_QUARTER_NO)
    ).agg(*aliased_columns(agg_exprs))
    return quarterly.select(
        "company_name",
        "quarter_no",
        *aliased_columns(quarter_label=_quarter_label_expr("quarter_no")),
        *agg_exprs,
    )


def _filter_quarters(kpis: DataFrame, quarter_nos: Sequence[int]) -> DataFrame:
    """Filter to the given quarters, using date ranges to allow predicate pushdown."""

    def quarter_start_expr(quarter_no: int) -> str:
        return f"make_date({quarter_no // 4}, {quarter_no % 4 * 3 + 1}, 1)"

    predicates = [
        f"report_period >= {quarter_start_expr(n)} AND report_period < {quarter_start_expr(n + 1)}"
        for n in quarter_nos
    ]
    return kpis.filter(" OR ".join(["false", *predicates]))


def build_snapshot(kpis: DataFrame, current: str | None = None) -> DataFrame:
    """Average each metric by eligible company and calendar quarter, optionally for the `current` quarter only."""
    filtered = (
        kpis
        if current is None
        else _filter_quarters(kpis, [parse_quarter_number(current)])
    )
    return _aggregate_snapshot(filtered, get_ineligible_companies(kpis)).drop(
        "quarter_no"
    )


def _collect_company_quarters(kpis: DataFrame) -> DataFrame:
    agg_exprs = aliased_columns(
        eligible=is_eligible(f"bit_or({KPI_PRESENCE_MASK})"),
        quarters=f"collect_set({_QUARTER_NO})",
    )
    return (
        kpis.filter("company_name IS NOT NULL").groupBy("company_name").agg(*agg_exprs)
    )


def build_calendar(kpis: DataFrame) -> DataFrame:
    """Return the quarters in which eligible companies report, ranked latest first, with their preceding quarters.

    There are at most four quarters a year, which bounds each company's `collect_set` and the unpartitioned window.
    """
    return _build_calendar_from_companies(_collect_company_quarters(kpis))


def _build_calendar_from_companies(companies: DataFrame) -> DataFrame:
    quarter_counts = (
        companies.filter("eligible")
        .selectExpr("explode(quarters) AS quarter_no")
        .groupBy("quarter_no")
        .count()
    )
    label_expr = _quarter_label_expr("quarter_no")
    newest_first = "ORDER BY quarter_no DESC"
    trailing_frame = f"ROWS BETWEEN CURRENT ROW AND {TRAILING_QUARTERS - 1} FOLLOWING"
    return quarter_counts.select(
        *aliased_columns(
            quarter_label=label_expr,
            position=f"row_number() OVER ({newest_first})",
            prior_label=f"lead({label_expr}) OVER ({newest_first})",
            trailing_labels=f"collect_list({label_expr}) OVER ({newest_first} {trailing_frame})",
            company_count="count",
        )
    )


def _lag_market_quarters(offset: int) -> LookBack:
    """Lag a metric by `offset` quarters of the market calendar, yielding null if the company skipped any of them."""
    is_consecutive = (
        f"lag(recency, {offset}) OVER ({_COMPANY_WINDOW}) = recency + {offset}"
    )
    return (
        lambda metric: f"IF({is_consecutive}, lag({metric}, {offset}) OVER ({_COMPANY_WINDOW}), NULL)"
    )


def _lag_calendar_quarters(offset: int) -> LookBack:
    """Lag a metric by exactly `offset` calendar quarters."""
    frame = f"RANGE BETWEEN {offset:d} PRECEDING AND {offset:d} PRECEDING"
    return lambda metric: f"max({metric}) OVER ({_COMPANY_WINDOW} {frame})"


_TRAILING_LAGS = {
    f"back_{offset}": _lag_market_quarters(offset)
    for offset in range(1, TRAILING_QUARTERS)
}


def _build_snapshot_with_calendar(
    kpis: DataFrame,
    current: str | None = None,
    back: int = 0,
    extra_quarter: str | None = None,
) -> DataFrame:
    """Build the snapshot with each quarter's `prior_label`, `recency` and a `wanted` flag marking output quarters.

    If `current` is set (a quarter label or `_LATEST`), only that quarter is flagged. One scan then finds
    the calendar and the eligible companies, and a second reads only that quarter, the `back` market
    quarters before it and `extra_quarter`.
    """
    columns = "quarter_label", "prior_label", "position AS recency"
    if current is None:
        return _aggregate_snapshot(kpis).join(
            broadcast(build_calendar(kpis).selectExpr(*columns, "true AS wanted")),
            "quarter_label",
        )
    companies = materialise(_collect_company_quarters(kpis))
    quarters = sorted(
        _build_calendar_from_companies(companies).selectExpr(*columns).collect(),
        key=lambda quarter: quarter.recency,
    )
    quarter_nos = [parse_quarter_number(quarter.quarter_label) for quarter in quarters]
    current_no = (
        max(quarter_nos, default=0)
        if current == _LATEST
        else parse_quarter_number(current)
    )
    required_quarters = [
        quarter_no for quarter_no in quarter_nos if quarter_no <= current_no
    ][: back + 1] + ([parse_quarter_number(extra_quarter)] if extra_quarter else [])
    calendar_rows = [
        (*quarter, quarter_no == current_no)
        for quarter, quarter_no in zip(quarters, quarter_nos)
    ]
    schema = "quarter_label string, prior_label string, recency int, wanted boolean"
    snapshot = _aggregate_snapshot(
        _filter_quarters(kpis, required_quarters), companies.filter("NOT eligible")
    )
    return snapshot.join(
        broadcast(create_local_df(kpis.sparkSession, calendar_rows, schema)),
        "quarter_label",
    )


def _resolve_ranking_metrics(metric: str | None) -> Sequence[str]:
    if metric not in (None, *RANKING_METRICS):
        raise ValueError(
            f"Unknown ranking metric {metric!r}; choose one of {list(RANKING_METRICS)}"
        )
    return [metric] if metric else RANKING_METRICS


def _count_quarters_between(current: str | None, prior: str) -> int:
    if current in (None, _LATEST) or parse_quarter_number(
        prior
    ) >= parse_quarter_number(current):
        raise ValueError("A prior quarter needs a current quarter that is later")
    return parse_quarter_number(current) - parse_quarter_number(prior)


def _unpivot_metrics(
    quarterly: DataFrame, metric_names: Sequence[str], lags: Mapping[str, LookBack]
) -> DataFrame:
    """Unpivot to one row per company, `wanted` quarter and `metric`, with `current_value` and a column per lag."""
    lag_exprs = {
        f"{name}_{metric}": lag_fn(metric)
        for name, lag_fn in lags.items()
        for metric in metric_names
    }
    unpivot_expr = explode_records(
        {
            "metric": quoted(metric),
            "current_value": metric,
            **{name: f"{name}_{metric}" for name in lags},
        }
        for metric in metric_names
    )
    return (
        quarterly.select("*", *aliased_columns(lag_exprs))
        .filter("wanted")
        .select(*quarterly.columns, unpivot_expr)
    )


def _stability_exprs() -> dict[str, str]:
    value_columns = ["current_value", *_TRAILING_LAGS]
    # Pairwise differences need no mean, so close values lose no precision and equal values give exactly 0.
    sum_squared_diffs = " + ".join(
        f"({a} - {b}) * ({a} - {b})" for a, b in combinations(value_columns, 2)
    )
    return {
        "mean_abs": f"({' + '.join(f'abs({column})' for column in value_columns)}) / {len(value_columns)}",
        "std_dev": f"sqrt(({sum_squared_diffs}) / {len(value_columns) * (len(value_columns) - 1)})",
    }


def compute_metric_changes(
    kpis: DataFrame,
    quarters_back: int | None = None,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Compute each company's change in each ranking metric, optionally for one `metric` or `current` quarter.

    The baseline is `prior` if given, otherwise the quarter exactly `quarters_back` calendar quarters
    earlier. If neither is set, it is the previous quarter in the market calendar.
    """
    quarters_back = (
        quarters_back if prior is None else _count_quarters_between(current, prior)
    )
    if quarters_back is None:
        quarterly = _build_snapshot_with_calendar(kpis, current, back=1)
        lag_fn = _lag_market_quarters(1)
    else:
        filtered, output_predicate = kpis, "true"
        if current is not None:
            current_no = parse_quarter_number(current)
            filtered = _filter_quarters(kpis, [current_no, current_no - quarters_back])
            output_predicate = f"quarter_no = {current_no}"
        calendar_columns = aliased_columns(
            prior_label=_quarter_label_expr(f"(quarter_no - {quarters_back:d})"),
            wanted=output_predicate,
        )
        quarterly = _aggregate_snapshot(
            filtered, get_ineligible_companies(kpis)
        ).select("*", *calendar_columns)
        lag_fn = _lag_calendar_quarters(quarters_back)
    unpivoted = _unpivot_metrics(
        quarterly, _resolve_ranking_metrics(metric), {"prior_value": lag_fn}
    )
    columns = (
        "quarter_label",
        "metric",
        "company_name",
        "prior_label",
        "current_value",
        "prior_value",
    )
    return unpivoted.select(*columns, *aliased_columns(delta=_DELTA)).filter(
        "delta IS NOT NULL"
    )


def compute_stability(
    kpis: DataFrame, metric: str | None = None, current: str | None = None
) -> DataFrame:
    """Compute each ranking metric's rolling standard deviation over four consecutive market quarters.

    If `current` is set, only the window ending in that quarter is returned.
    """
    trailing = _unpivot_metrics(
        _build_snapshot_with_calendar(kpis, current, len(_TRAILING_LAGS)),
        _resolve_ranking_metrics(metric),
        _TRAILING_LAGS,
    )
    return trailing.select(
        "quarter_label", "metric", "company_name", *aliased_columns(_stability_exprs())
    ).filter(_IS_MATERIAL)


def _score_leaderboard_candidates(
    kpis: DataFrame, metric: str | None, current: str | None, prior: str | None
) -> DataFrame:
    """Compute each company's `score` for every leaderboard it qualifies for, keeping its quarterly metrics."""
    metric_names = _resolve_ranking_metrics(metric)
    lag_fn = (
        _lag_market_quarters(1)
        if prior is None
        else _lag_calendar_quarters(_count_quarters_between(current, prior))
    )
    unpivoted = _unpivot_metrics(
        _build_snapshot_with_calendar(kpis, current, len(_TRAILING_LAGS), prior),
        metric_names,
        {"prior_value": lag_fn, **_TRAILING_LAGS},
    )
    scores = explode_records(
        [
            {"board": "'rising'", "score": "delta", "standing": "0 - delta"},
            {
                "board": "'consistent'",
                "score": f"IF({_IS_MATERIAL}, std_dev, NULL)",
                "standing": "std_dev",
            },
        ]
    )
    return (
        unpivoted.select("*", *aliased_columns(_stability_exprs(), delta=_DELTA))
        .select("*", scores)
        .filter("score IS NOT NULL")
    )


def _select_leaders(candidates: DataFrame) -> DataFrame:
    # All candidates are sorted by leaderboard, and one integer sort key compares faster than three strings.
    metric_no = f"array_position(array({quoted_list(RANKING_METRICS)}), metric)"
    board_no = aliased_columns(
        board_no=f"(quarter_no * {len(RANKING_METRICS)} + {metric_no}) * 2 + int(board = 'rising')"
    )
    return top_n_per_group(
        candidates.select("*", *board_no),
        ["board_no"],
        "standing, company_name",
        LEADERBOARD_SIZE,
    )


def build_leaderboards(
    kpis: DataFrame,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Return the top ten 'rising' and 'consistent' companies per quarter and ranking metric.

    `metric` and `current` filter the result to one metric and one quarter; `prior` sets the
    baseline quarter for the 'rising' leaderboard.
    """
    columns = (
        "quarter_label",
        "metric",
        "board",
        "position",
        "company_name",
        "score",
        "current_value",
    )
    return _select_leaders(
        _score_leaderboard_candidates(kpis, metric, current, prior)
    ).select(*columns)


def build_metric_matrix(
    kpis: DataFrame,
    metric: str | None = None,
    current: str | None = None,
    prior: str | None = None,
) -> DataFrame:
    """Return every metric for one quarter's leaders (the latest by default) as cells with display text and a tone."""
    leaders = _select_leaders(
        _score_leaderboard_candidates(kpis, metric, current or _LATEST, prior)
    ).withColumnRenamed("metric", "rank_metric")
    value_columns = {**{name: name for name in METRICS}, "delta": "score"}
    cells = (
        leaders.select("*", *aliased_columns(short_name=short_name("company_name")))
        .select(
            "*",
            explode_records(
                {"metric": quoted(name), "value": column}
                for name, column in value_columns.items()
            ),
        )
        .filter("metric != 'delta' OR board = 'rising'")
    )
    is_leverage_change = "metric = 'delta' AND rank_metric = 'debt_to_equity'"
    display_expr = f"""CASE
        WHEN {is_leverage_change} THEN {multiple('value', plus=True)}
        WHEN metric = 'delta' THEN {percentage('value', decimals=2, plus=True)}
        WHEN metric = 'debt_to_equity' THEN {multiple('value')}
        WHEN endswith(metric, '_pct') THEN {percentage('value')}
        ELSE {compact_money('value')} END"""
    tone_score = f"""CASE
        WHEN {is_leverage_change} THEN -value
        WHEN metric = 'debt_to_equity' THEN int(value < 0.5) - int(value > 2)
        WHEN metric NOT IN ({quoted_list(_NEUTRAL_METRICS)}) THEN value END"""
    tone_expr = first_matching_name(
        {"good": f"{tone_score} > 0", "bad": f"{tone_score} < 0"}, otherwise="neutral"
    )
    columns = (
        "rank_metric",
        "board",
        "position",
        "metric",
        "company_name",
        "short_name",
        "value",
    )
    return cells.select(
        *columns, *aliased_columns(display=display_expr, tone=tone_expr)
    )


def pivot_metric_matrix(cells: DataFrame) -> DataFrame:
    """Pivot `build_metric_matrix` output for display: a header of short names, a row per metric and a column per rank."""
    row_labels = ("company", "delta", *METRICS)
    unpivot_expr = explode_records(
        [
            {"line": "metric", "text": "display"},
            {"line": "'company'", "text": "short_name"},
        ]
    )
    pivot_values = [f"place_{position}" for position in range(1, LEADERBOARD_SIZE + 1)]
    line_no = aliased_columns(
        line_no=f"int(array_position(array({quoted_list(row_labels)}), line))"
    )
    unpivoted = cells.select(
        "rank_metric",
        "board",
        *aliased_columns(place="concat('place_', position)"),
        unpivot_expr,
    )
    return (
        unpivoted.groupBy("rank_metric", "board", *line_no, "line")
        .pivot("place", pivot_values)
        .agg(F.max("text"))
    )
