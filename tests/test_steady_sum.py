"""Sums that must not change with the order or the partitioning of rows."""

from __future__ import annotations

import math
import random

import pytest

from trendlake.operators.steady_sum import steady_sum
from trendlake.plans import covid


def values_of_all_sizes(r: random.Random, n: int) -> list[float]:
    return [r.choice([-1, 1]) * r.random() * 10.0 ** r.randrange(-300, 300, 7) for _ in range(n)]


def test_every_partitioning_gives_the_same_bits(spark):
    r = random.Random(1)
    rows = [(key, value) for key in ("a", None) for value in [*values_of_all_sizes(r, 300), *(r.random() for _ in range(900))]]
    rows += [("small", r.uniform(-1, 1)) for _ in range(2000)] + [("none", None), ("zero", 0.0), ("edge", 2.0**20), ("edge", -(2.0**20) + 2.0**-33)]
    rows += [("cancel", 1e300), ("cancel", 1.0), ("cancel", -1e300), ("tiny", 2.0**-1040), ("tiny", 2.0**-1040)]
    results = set()
    for parts in (1, 3, 8):
        r.shuffle(rows)
        df = spark.createDataFrame(rows, "total string, band double").repartition(parts)
        found = steady_sum(df.withColumnRenamed("total", "key"), "band", ("key",)).collect()
        results.add(tuple(sorted((str(row.key), row.total is not None and row.total.hex(), row.n) for row in found)))
    assert len(results) == 1
    for key, total, n in results.pop():
        own = [value for k, value in rows if str(k) == key and value is not None]
        assert n == len(own)
        assert (float.fromhex(total) == pytest.approx(math.fsum(own), rel=1e-14, abs=0)) if own else total is False


def test_global_mean_of_no_rows_and_of_shuffled_rows(spark):
    r = random.Random(2)
    rows = [(r.random() * 10.0 ** r.randrange(-8, 9),) for _ in range(3000)]
    means = set()
    for parts in (1, 2, 7):
        r.shuffle(rows)
        df = spark.createDataFrame(rows, "new_cases_per_million double").repartition(parts)
        means.add(tuple(covid.global_average(df).first()))
    assert len(means) == 1 and means.pop() == (pytest.approx(math.fsum(v for v, in rows) / 3000, rel=1e-15), 3000)
    assert tuple(covid.global_average(df.where("false")).first()) == (None, 0)
