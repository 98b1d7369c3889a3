"""URL filtering with explicit rules, falling back to character-level language models for unmatched URLs.

One variable-order Markov model is trained on accepted URLs and one on rejected URLs. Each model uses
a context only if it meets a minimum count, and the orders are interpolated with Witten-Bell smoothing.
The models are stored as DataFrames, so they can be any size, and scoring is a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lit,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    translate,
    unhex,
    when,
    xxhash64,
)

from quarterbook.functions.sql import aliased_columns
from quarterbook.llm.learning import tune_thresholds
from quarterbook.operators.joins import join_lookup, build_sized_lookup
from quarterbook.sources.workspace import materialise

MAX_ORDER = 5
MIN_CONTEXT_COUNT = 3

# Control characters that mark the start and end of a URL.
_START, _END = "\x02", "\x03"

# The lowest order backs off to a uniform distribution over this many characters.
_ALPHABET_SIZE = 256

# One in this many labelled URLs is held out from training to calibrate the threshold.
_CALIBRATION_MODULUS = 5

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    """An 'allow' or 'block' rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def apply_url_rules(pages_df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace host, path, rule and rule_verdict. The last two are null if no rule matches.

    The host follows the first `://` and has A-Z lower-cased. If the URL is null or has no `://`, host and
    path are empty. The longest matching rule takes precedence, with ties broken by list order.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    parsed_df = pages_df.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    dot_prefixed_host = concat(lit("."), "host")
    conditions = [
        dot_prefixed_host.endswith(f".{rule.host}") & col("path").startswith(rule.path)
        for rule in sorted_rules
    ]

    def get_first_match(values: list[str]) -> Column:
        return coalesce(*map(when, conditions, values), lit(None).cast("string"))

    rule_names = [rule.host + rule.path for rule in sorted_rules]
    verdicts = [rule.verdict for rule in sorted_rules]
    return parsed_df.withColumns(
        {"rule": get_first_match(rule_names), "rule_verdict": get_first_match(verdicts)}
    )


def count_transitions(examples_df: DataFrame, max_order: int = MAX_ORDER) -> DataFrame:
    """Count how often each character follows each context of up to `max_order` characters in (url, label) rows.

    The output columns are context, symbol, and the counts `accepted` (label 0) and `rejected` (label 1).
    """
    count_exprs = aliased_columns(
        accepted="count_if(label = 0)", rejected="count_if(label = 1)"
    )
    ngram_counts_df = (
        examples_df.select("label", _explode_ngrams(max_order))
        .groupBy("gram")
        .agg(*count_exprs)
    )
    sum_exprs = aliased_columns(accepted="sum(accepted)", rejected="sum(rejected)")
    return (
        _expand_ngram_orders(ngram_counts_df, max_order)
        .groupBy("context", "symbol")
        .agg(*sum_exprs)
    )


def score_urls(
    urls_df: DataFrame,
    transitions_df: DataFrame,
    max_order: int = MAX_ORDER,
    min_context_count: int = MIN_CONTEXT_COUNT,
) -> DataFrame:
    """Return each distinct `url` with `score`, the per-character mean of log P(rejected model) - log P(accepted model).

    The end marker counts as a character. If either class has no examples, every score is 0.
    """
    transition_lookup = build_sized_lookup(materialise(transitions_df))
    context_stats = {
        f"{class_name}_total": f"sum({class_name})"
        for class_name in ("accepted", "rejected")
    }
    context_stats |= {
        f"{class_name}_kinds": f"count_if({class_name} > 0)"
        for class_name in ("accepted", "rejected")
    }
    context_lookup = build_sized_lookup(
        materialise(
            transition_lookup.rows.groupBy("context").agg(
                *aliased_columns(context_stats)
            )
        )
    )

    # Key on the URL's digest from here on, to avoid copying a very long URL once per character.
    distinct_urls_df = (
        urls_df.select("url").distinct().withColumn("digest", unhex(md5("url")))
    )
    ngrams_df = distinct_urls_df.select("digest", _explode_ngrams(max_order))
    ngram_counts_df = materialise(ngrams_df.groupBy("gram").count())
    expanded_df = _expand_ngram_orders(ngram_counts_df.select("gram"), max_order)
    ngram_stats_df = join_lookup(
        join_lookup(expanded_df, context_lookup, ["context"], "left"),
        transition_lookup,
        ["context", "symbol"],
        "left",
    )
    levels = sort_array(
        collect_list(struct("order", "accepted", "rejected", *context_stats))
    ).alias("levels")
    log_ratio = f"ln({_interpolated_probability('rejected', min_context_count)} / {_interpolated_probability('accepted', min_context_count)})"
    # Use fixed-point integers (scaled by 1e9) so the score does not depend on summation order.
    term_expr = f"IF(levels[0].accepted_total > 0 AND levels[0].rejected_total > 0, CAST(round(1e9 * {log_ratio}) AS long), 0)"
    term_lookup = build_sized_lookup(
        materialise(
            ngram_stats_df.groupBy("gram")
            .agg(levels)
            .select("gram", *aliased_columns(term=term_expr))
        )
    )
    terms_by_url = join_lookup(
        ngrams_df, term_lookup, ["gram"], counts=ngram_counts_df
    ).groupBy("digest")
    return distinct_urls_df.join(
        terms_by_url.agg(*aliased_columns(score="sum(term) / count(*) / 1e9")), "digest"
    ).drop("digest")


def filter_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    examples_df: DataFrame | None = None,
    max_order: int = MAX_ORDER,
) -> DataFrame:
    """Return page_id, url, host, path, rule, score, threshold and verdict ('allow' or 'block') for each input row.

    A matching rule takes precedence. Other URLs are blocked if their score reaches the threshold. The
    labelled data is every distinct URL matched by a rule, plus `examples_df` (url, label; 1 is rejected).
    A fifth of it is held out to choose the threshold with the fewest errors. The models block nothing
    unless the training data contains both accepted and rejected URLs.

    A null URL is treated as an empty string. IDs may be null or duplicated, identical URLs get the same
    verdict, other columns are ignored, and empty input returns no rows.
    """
    rule_results_df = apply_url_rules(
        pages_df.select("page_id", "url"), rules
    ).withColumnRenamed("url", "given_url")
    rule_results_df = rule_results_df.withColumn(
        "url", coalesce(col("given_url").cast("string"), lit(""))
    )
    urls_df = rule_results_df.select(
        "url", (col("rule_verdict") == "block").cast("int").alias("label")
    )
    if examples_df is not None:
        urls_df = urls_df.union(
            examples_df.select("url", col("label").cast("int")).dropna()
        )
    urls_df = materialise(urls_df.groupBy("url").agg(F.max("label").alias("label")))
    labelled_df = urls_df.filter("label IS NOT NULL")
    is_holdout = pmod(xxhash64("url"), _CALIBRATION_MODULUS) == 0

    transitions_df = count_transitions(labelled_df.filter(~is_holdout), max_order)
    score_lookup = build_sized_lookup(
        materialise(score_urls(urls_df, transitions_df, max_order))
    )
    threshold = lit(
        _calibrate_threshold(
            join_lookup(labelled_df.filter(is_holdout), score_lookup, ["url"])
        )
    )
    verdict = coalesce(
        "rule_verdict", when(col("score") >= threshold, "block").otherwise("allow")
    )
    classified_df = join_lookup(rule_results_df, score_lookup, ["url"]).withColumns(
        {"threshold": threshold, "verdict": verdict}
    )
    return classified_df.selectExpr(
        "page_id",
        "given_url AS url",
        "host",
        "path",
        "rule",
        "score",
        "threshold",
        "verdict",
    )


def _calibrate_threshold(scored_df: DataFrame, step: float = 0.002) -> float:
    """Tune the threshold on (score, label) rows. The default is just above 0, since a score of 0 means no evidence."""
    nonzero_df = scored_df.filter("score != 0").withColumn("segment", lit("all"))
    best_row = tune_thresholds(nonzero_df, default=step, step=step, pull=1.0).first()
    return step if best_row is None else best_row.threshold


def _explode_ngrams(max_order: int) -> Column:
    """Explode `url` into one `gram` per character, including the end marker: the longest context plus the character."""
    padded_url = concat(lit(_START * max_order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded_url, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ).alias("gram")


def _expand_ngram_orders(ngrams_df: DataFrame, max_order: int) -> DataFrame:
    expanded_df = ngrams_df.selectExpr(
        "*", f"explode(sequence(0, {max_order})) AS order"
    )
    return expanded_df.select(
        "*",
        *aliased_columns(
            context=f"substr(gram, {max_order + 1} - order, order)",
            symbol="right(gram, 1)",
        ),
    )


def _interpolated_probability(class_name: str, min_context_count: int) -> str:
    """Build the SQL expression for a symbol's Witten-Bell probability under one class's model.

    Each context weights the lower-order estimate by the number of distinct symbols seen after it.
    """
    total_count = f"level.{class_name}_total"
    distinct_count = f"level.{class_name}_kinds"
    smoothed_expr = f"(coalesce(level.{class_name}, 0) + {distinct_count} * shorter) / ({total_count} + {distinct_count})"
    merge_expr = f"IF({total_count} >= {min_context_count}, {smoothed_expr}, shorter)"
    return f"aggregate(levels, 1D / {_ALPHABET_SIZE}, (shorter, level) -> {merge_expr})"
