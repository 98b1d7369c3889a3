"""Tests distributed ranks and medians against reference results computed in Python."""

from __future__ import annotations

import random
import statistics
from collections import defaultdict
from itertools import count

import pytest

from quarterbook.operators.ranking import describe, number_rows
from quarterbook.sources.literals import create_local_df
from tests.compare import LARGE_DATA_CONF, assert_same_rows, index_by, settings


def test_row_numbers_for_groups_spanning_many_partitions(spark):
    rng = random.Random(2)
    rows = [
        (
            rng.choice([None, None, "hot", "hot", f"g{rng.randrange(50)}"]),
            rng.randrange(5),
            n,
        )
        for n in range(3000)
    ]
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[2]))
    group_counters = defaultdict(lambda: count(1))
    expected = [(*row, next(group_counters[row[0]])) for row in sorted_rows]
    with settings(spark, LARGE_DATA_CONF):
        df = create_local_df(spark, rows, "team string, score int, id int")
        assert_same_rows(
            number_rows(df, ["team"], ["score", "id"], descending=["score"]), expected
        )


@pytest.mark.parametrize("rows_per_task", [1_000_000, 0])
@pytest.mark.parametrize("size", [1, 2, 5, 60_000])
def test_medians_are_exact(spark, size, rows_per_task):
    rng = random.Random(size)
    columns = {
        "smooth": [rng.lognormvariate(0, 3) for _ in range(size)],
        "hot_value": [
            rng.choice([0.0, rng.gauss(0, 1), rng.gauss(0, 1)]) for _ in range(size)
        ],
        "two_halves": [float(n % 2) for n in range(size)],
        "gappy": [None if n % 7 == 3 else float(n) for n in range(size)],
    }
    df = create_local_df(
        spark,
        list(zip(*columns.values())),
        ", ".join(f"{name} double" for name in columns),
    )
    with settings(spark, LARGE_DATA_CONF):
        stats = index_by(
            describe(df.repartition(7), list(columns), rows_per_task), "column_name"
        )
    for name, values in columns.items():
        values = [value for value in values if value is not None]
        assert (stats[name].value_count, stats[name].median) == (
            len(values),
            statistics.median(values),
        )


def test_median_of_empty_input_is_null(spark):
    assert_same_rows(
        describe(create_local_df(spark, [], "x double"), ["x"]),
        [("x", 0, None, None, None, None)],
    )
