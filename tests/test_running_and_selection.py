"""Tests for running totals and rank selection against sort-based reference calculations."""

import math
import random
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from latecast.operators.running import with_running_totals
from latecast.operators.selection import exact_quantiles, select_values_at_ranks
from tests.support import LARGE_TABLE_CONF, assert_same_rows, frame, settings

SORT_VALUES = {
    "string": [None, "", "a", "A", 'q"\\', "é", "😡", "￮", "z\n"],
    "double": [None, -math.inf, -1e300, -0.1, 0.0, 5e-324, 0.1, 0.1 + 2e-17, math.inf],
    "timestamp_ntz": [
        None,
        *(datetime(2021, 3, 14, 2, 30) + timedelta(microseconds=n) for n in range(5)),
    ],
}


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_CONF], ids=["whole", "sliced"])
@pytest.mark.parametrize("kind", SORT_VALUES)
def test_running_totals_match_python_reference(spark, kind, plan):
    rng = random.Random(3)
    groups = ["hot", "hot", "hot", None, "", *(f"small{n}" for n in range(3))]
    rows = [
        (
            rng.choice([*groups, f"single{n}"]),
            rng.choice(SORT_VALUES[kind]),
            n,
            rng.randrange(-2, 9),
        )
        for n in range(900)
    ]
    group_totals, preceding_totals = Counter(), {}
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        preceding_totals[row] = group_totals[row[0]]
        group_totals[row[0]] += row[3]

    with settings(spark, plan):
        totals_df = with_running_totals(
            frame(spark, f"g string, k {kind}, id int, m int", rows),
            ["g"],
            ["k", "id"],
            ["m"],
        )
        assert_same_rows(
            totals_df,
            [(*row, preceding_totals[row], group_totals[row[0]]) for row in rows],
        )


def test_running_totals_distribute_hot_key_across_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "'hot' AS seller", "0 AS moment", "id", "1 AS n"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = with_running_totals(
            df, ["seller"], ["moment", "id"], ["n"]
        ).withColumn("task", F.spark_partition_id())
        partition_stats = (
            totals_df.groupBy("task")
            .agg(F.count("*"), F.expr("every(n_before = id AND n_total = 400000)"))
            .collect()
        )
    assert all(is_correct for _, _, is_correct in partition_stats)
    assert max(size for _, size, _ in partition_stats) < 400_000 / 3


@pytest.mark.parametrize("subdivisions", [4, 4096])
def test_values_at_ranks_match_sorted_list(spark, subdivisions):
    rng = random.Random(5)
    groups = {
        0: [rng.gauss(0, 1) for _ in range(3000)],
        1: [1e9 + rng.random() * 1e-3 for _ in range(600)],
        2: [rng.choice([0.0, -0.0, 0.0, 7.0, -rng.random()]) for _ in range(900)],
        3: [-1e308, 1e308, 5e-324, 1e-323, -5e-324],
        4: [2.5],
    }
    rows = [
        (group, value)
        for group, values in groups.items()
        for value in [*values, None, math.nan, math.inf]
    ]

    def get_ranks(group: int, size: int) -> list[int]:
        return [0, size // 3, size // 2, size // 2, size - 1]

    actual = select_values_at_ranks(
        frame(spark, "group int, value double", [*rows, (5, None)]),
        get_ranks,
        subdivisions,
    )
    assert actual == {
        group: (
            len(values),
            [sorted(values)[rank] for rank in get_ranks(group, len(values))],
        )
        for group, values in groups.items()
    }


def test_exact_quantiles_match_numpy_interpolation(spark):
    values = np.random.default_rng(2).lognormal(size=1001)
    rows = [
        (value, [1, 2, 3, 10][i] if i < 4 else None, None)
        for i, value in enumerate(values)
    ]
    actual = exact_quantiles(
        frame(spark, "a double, b int, c double", rows),
        {"a": 0.9937, "b": 0.5, "c": 0.5},
    )
    assert actual == {
        "a": pytest.approx(np.quantile(values, 0.9937), rel=1e-12),
        "b": 2.5,
        "c": None,
    }
