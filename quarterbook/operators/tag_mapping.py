"""Map reported tags to KPIs by dictionary, statement label, taxonomy label and tag name, in that order of precedence.

A mapping applies to an entire quarter, since one filer's label is assumed to describe the tag for all filers.
Rules are compiled in chunks into literal patterns and evaluated once per distinct text rather than per fact.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from quarterbook.functions.sql import (
    case_by_key,
    pushdown_barrier,
    aliased_columns,
    quoted,
    quoted_list,
)
from quarterbook.operators.joins import Lookup, fits_broadcast, join_lookup, union_all
from quarterbook.standard_tags import TagRule

TAG_KEY = ["quarter", "financial_tag"]

# Priority by rule type. Lower values take precedence, and dictionary priorities start at 0.
RULE_PRIORITIES = {"plabel": 90, "tlabel": 95, "tag": 99}

# Maximum rules per expression, to keep the generated code within JVM limits.
_RULES_PER_CHUNK = 200


def _regex_condition(pattern: str) -> str:
    # (?i) ignores the case of ASCII letters only; (?d) makes LF the only line ending for `.` and `$`.
    return f"text RLIKE {quoted('(?id)' + pattern)}"


def _substring_prefilter(pattern: str) -> str:
    """Build a substring check on `lower_text` to skip the regex for most texts, if it is an alternation of plain words."""
    if not re.fullmatch(r"([A-Za-z |^$]|\.\*)*", pattern):
        return "true"
    substrings = {
        max(re.split("[^a-z ]", alternative), key=len)
        for alternative in pattern.lower().split("|")
    }
    return (
        "("
        + " OR ".join(
            f"contains(lower_text, {quoted(substring)})"
            for substring in sorted(substrings)
        )
        + ")"
    )


def _rule_condition(rule: TagRule) -> str:
    conditions = [f"applies_to = {quoted(rule.applies_to)}"]
    if rule.applies_to == "plabel":
        conditions.append(
            "false" if rule.stmt is None else f"statement_type = {quoted(rule.stmt)}"
        )
    conditions += [_substring_prefilter(rule.pattern), _regex_condition(rule.pattern)]
    if rule.unless_pattern is not None:
        conditions.append(f"NOT {_regex_condition(rule.unless_pattern)}")
    return " AND ".join(conditions)


def _chunk_rule_conditions(rules: Sequence[TagRule]) -> list[dict[int, str]]:
    """Split the rule conditions, keyed by rule index, into chunks. Always returns at least one chunk."""
    conditions = list(enumerate(map(_rule_condition, rules)))
    return [
        dict(conditions[start : start + _RULES_PER_CHUNK])
        for start in range(0, len(rules) or 1, _RULES_PER_CHUNK)
    ]


def get_candidate_labels(
    presentation_df: DataFrame, taxonomy_df: DataFrame, rules: Sequence[TagRule]
) -> DataFrame:
    """Return the statement and taxonomy labels that a rule could apply to."""
    statement_types = sorted(
        {
            rule.stmt
            for rule in rules
            if rule.applies_to == "plabel" and rule.stmt is not None
        }
    )
    statement_labels_df = presentation_df.filter(
        f"statement_type IN ({quoted_list(statement_types) or 'NULL'})"
    ).select(
        *TAG_KEY,
        "statement_type",
        *aliased_columns(applies_to="'plabel'", text="presentation_label"),
    )
    taxonomy_labels_df = taxonomy_df.select(
        *TAG_KEY,
        *aliased_columns(statement_type="''", applies_to="'tlabel'", text="label"),
    )
    return statement_labels_df.unionByName(taxonomy_labels_df)


def filter_matching_labels(labels_df: DataFrame, rules: Sequence[TagRule]) -> DataFrame:
    """Keep the labels from `get_candidate_labels` that match a rule. This small subset yields the same mappings."""
    chunks = _chunk_rule_conditions(
        [rule for rule in rules if rule.applies_to != "tag"]
    )
    # Prevent Catalyst from pushing the filter below the deduplication, where it would run on every row.
    distinct_df = labels_df.distinct().select(
        "*", pushdown_barrier(lower_text="lower(text)")
    )
    matched_dfs = (
        distinct_df.filter(f"({' OR '.join(['false', *chunk.values()])}) IS TRUE")
        for chunk in chunks
    )
    return union_all(matched_dfs).select(labels_df.columns)


def _get_distinct_texts(facts_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the distinct labels and tag names. A tag name is included if and only if a fact uses the tag."""
    tag_names_df = facts_df.select(
        *TAG_KEY,
        *aliased_columns(statement_type="''", applies_to="'tag'", text="string(NULL)"),
    )
    text_expr = "IF(applies_to = 'tag', financial_tag, text)"
    text_columns = aliased_columns(
        text=text_expr, lower_text=f"coalesce(lower({text_expr}), '')"
    )
    return (
        labels_df.unionByName(tag_names_df)
        .distinct()
        .select(*TAG_KEY, "statement_type", "applies_to", *text_columns)
    )


def _aggregate_by_used_tag(texts_df: DataFrame, **aggregates: str) -> DataFrame:
    usage_count_expr = "count_if(applies_to = 'tag' AND financial_tag IS NOT NULL)"
    return (
        texts_df.groupBy(TAG_KEY)
        .agg(*aliased_columns(aggregates, uses=usage_count_expr))
        .filter("uses > 0")
    )


def _rule_lookup_exprs(rules: Sequence[TagRule]) -> dict[str, str]:
    """Build expressions that look up a rule's number, type and KPI by the rule index in the `place` column."""
    return {
        "rule_no": f"bigint(get(array({', '.join(f'{rule.rule_no:d}L' for rule in rules)}), place))",
        "applies_to": f"string(get(array({quoted_list(rule.applies_to for rule in rules)}), place))",
        "kpi": f"string(get(array({quoted_list(rule.kpi for rule in rules)}), place))",
    }


def find_rule_matches(
    facts_df: DataFrame, labels_df: DataFrame, rules: Sequence[TagRule]
) -> DataFrame:
    """Return all matching rules per quarter and tag, ignoring precedence. `labels_df` is from `get_candidate_labels`."""
    texts_df = _get_distinct_texts(facts_df, labels_df)

    def find_all_matches(chunk: dict[int, str]) -> DataFrame:
        match_exprs = ", ".join(
            [
                "-1",
                *(
                    f"IF({condition}, {rule_index}, -1)"
                    for rule_index, condition in chunk.items()
                ),
            ]
        )
        return texts_df.select(
            "*",
            *aliased_columns(
                place=f"explode_outer(array_remove(array({match_exprs}), -1))"
            ),
        )

    tags_df = _aggregate_by_used_tag(
        union_all(map(find_all_matches, _chunk_rule_conditions(rules))),
        places="collect_set(place)",
    )
    return tags_df.selectExpr(*TAG_KEY, "explode(places) AS place").select(
        *TAG_KEY, *aliased_columns(_rule_lookup_exprs(rules))
    )


def _map_by_rules(
    facts_df: DataFrame, labels_df: DataFrame, rules: Sequence[TagRule]
) -> DataFrame:
    """Return the first matching rule's `kpi`, `priority` and `source` per quarter and tag, or nulls if none matches."""
    sorted_rules = sorted(
        (rule for rule in rules if rule.applies_to in RULE_PRIORITIES),
        key=lambda rule: (RULE_PRIORITIES[rule.applies_to], rule.rule_no),
    )
    texts_df = _get_distinct_texts(facts_df, labels_df)

    def find_first_match(chunk: dict[int, str]) -> DataFrame:
        when_clauses = " ".join(
            f"WHEN {condition} THEN {rule_index}"
            for rule_index, condition in chunk.items()
        )
        with_rule_index_df = texts_df.select(
            "*",
            *aliased_columns(
                place=f"CASE WHEN text IS NULL THEN int(NULL) {when_clauses} END"
            ),
        )
        # Unmatched labels do not affect the result. Null their tags so they aggregate to one row before the next shuffle.
        return with_rule_index_df.withColumn(
            "financial_tag",
            expr("IF(place >= 0 OR applies_to = 'tag', financial_tag, NULL)"),
        )

    rule_exprs = _rule_lookup_exprs(sorted_rules)
    priority_expr = case_by_key(
        rule_exprs["applies_to"],
        {source: str(priority) for source, priority in RULE_PRIORITIES.items()},
    )
    mapping_columns = aliased_columns(
        kpi=rule_exprs["kpi"], priority=priority_expr, source=rule_exprs["applies_to"]
    )
    return _aggregate_by_used_tag(
        union_all(map(find_first_match, _chunk_rule_conditions(sorted_rules))),
        place="min(place)",
    ).select(*TAG_KEY, *mapping_columns)


def tag_map(
    facts_df: DataFrame,
    labels_df: DataFrame,
    dictionary_df: DataFrame,
    rules: Sequence[TagRule],
) -> DataFrame:
    """Return one row per quarter and fact tag that maps to a KPI, with its `priority` and `source`."""
    dictionary_mapping_df = dictionary_df.selectExpr(
        "financial_tag", "struct(kpi, priority, 'dictionary' AS source) AS listed"
    )
    return (
        _map_by_rules(facts_df, labels_df, rules)
        .join(dictionary_mapping_df, "financial_tag", "left")
        .select(
            *TAG_KEY,
            *aliased_columns(
                {
                    name: f"coalesce(listed.{name}, {name})"
                    for name in ("kpi", "priority", "source")
                }
            ),
        )
        .filter("kpi IS NOT NULL")
    )


def map_facts_to_kpis(
    facts_df: DataFrame,
    mapping: Lookup,
    dictionary_df: DataFrame,
    key_counts_df: DataFrame | None = None,
) -> DataFrame:
    """Return the facts that match a `tag_map` entry, with their `kpi`, `priority` and `source`.

    Filers define custom tags, so the mapping grows with the data. When it is too large to broadcast,
    the dictionary still maps the standard tags, which are the hot keys, without a shuffle. Only the
    remaining facts are shuffled to join the mapping. `key_counts_df` identifies the hot tags among them.
    """
    if mapping.is_small:
        return join_lookup(facts_df, mapping, TAG_KEY)
    dictionary_mapping_df = dictionary_df.withColumn("source", lit("dictionary"))
    dictionary_mapping_df = (
        broadcast(dictionary_mapping_df)
        if fits_broadcast(dictionary_mapping_df)
        else dictionary_mapping_df
    )
    unmatched_df = facts_df.join(dictionary_mapping_df, "financial_tag", "left_anti")
    return facts_df.join(dictionary_mapping_df, "financial_tag").unionByName(
        join_lookup(unmatched_df, mapping, TAG_KEY, counts=key_counts_df)
    )
