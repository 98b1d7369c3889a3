"""Tests identity grouping against a reference implementation that merges sets pairwise."""

from __future__ import annotations

import random

from quarterbook.operators.identity import assign_identity_groups
from quarterbook.sources.literals import create_local_df
from tests.compare import assert_same_rows


def reference_identity_merge(pairs: set[tuple[int, str]]) -> list[tuple]:
    group_by_member = {}
    for pair in pairs:
        merged = set(pair).union(*(group_by_member.get(member, ()) for member in pair))
        group_by_member.update(dict.fromkeys(merged, merged))
    rows = []
    for company_id, name in pairs:
        ids = [member for member in group_by_member[name] if isinstance(member, int)]
        rows.append(
            (
                company_id,
                name,
                min(ids),
                len(ids),
                len(group_by_member[name]) - len(ids),
            )
        )
    return rows


def test_identity_groups_for_long_chains_hot_key_and_random_graph(spark):
    rng = random.Random(5)
    chains = {
        "sorted": list(range(-50, 150)),
        "shuffled": rng.sample(range(1000, 1200), 200),
    }
    pairs = {
        (ids[n + offset], f"{kind} {n}")
        for kind, ids in chains.items()
        for n in range(199)
        for offset in (0, 1)
    }
    pairs |= {(company_id, "SHARED") for company_id in range(2000, 2400)}
    pairs |= {
        (rng.randrange(3000, 3200), f"tangle {rng.randrange(200)}") for _ in range(260)
    }
    input_rows = [*pairs, *pairs, (0, ""), (2000, ""), (0, None), (2000, None)]
    actual_df = assign_identity_groups(
        create_local_df(spark, input_rows, "company_id bigint, company_name string")
    )
    assert_same_rows(actual_df, reference_identity_merge(pairs))
