"""Smallest determining column sets against a search through all sets.

Built rows are made up for the test.
"""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from rebuy.operators.dependencies import minimal_dependencies
from rebuy.plans import queries as q


def exceptions(rows, chosen, dependent):
    groups = {}
    for row in rows:
        groups.setdefault(tuple(row[i] for i in chosen), Counter())[row[dependent]] += 1
    return len(rows) - sum(max(g.values()) for g in groups.values())


def brute_force(rows, columns, tolerance_percent):
    found = set()
    for dependent in range(len(columns)):
        smallest = []
        for size in range(len(columns)):
            for chosen in combinations([i for i in range(len(columns)) if i != dependent], size):
                n = exceptions(rows, chosen, dependent)
                if 100 * n <= tolerance_percent * len(rows) and not any(
                        s <= set(chosen) for s in smallest):
                    smallest.append(set(chosen))
                    found.add((",".join(columns[i] for i in chosen), columns[dependent], n))
    return found


@pytest.mark.parametrize("seed, count, percent", [(1, 200, 1), (2, 40, 5), (3, 12, 0), (4, 1, 1), (5, 0, 1)])
def test_finds_every_smallest_set(spark, seed, count, percent):
    draw = random.Random(seed)
    rows = []
    for _ in range(count):
        a, b, c = draw.choice("xyz"), draw.choice(["p", "q", None]), draw.randrange(3)
        both = f"{a}{b}" if draw.random() > 0.01 else None
        rows.append((a, b, c, both, "same", a if draw.random() > 0.005 else "?"))
    columns = ["a", "b", "c", "both", "constant", "copy"]
    data = spark.createDataFrame(rows, "a string, b string, c int, both string, constant string, copy string")
    found = [tuple(r) for r in minimal_dependencies(data, columns, percent / 100).collect()]
    assert len(found) == len(set(found))
    assert set(found) == brute_force(rows, columns, percent)


def test_answers_of_the_order_data_are_smallest(spark, sf001):
    """Each answer holds, and leaving out any one of its columns breaks it."""
    from rebuy.operators.profiling import current_rows
    from rebuy.plans import tables
    columns = q.DESCRIPTIVE_COLUMNS
    rows = [tuple(r) for r in current_rows(tables.landed(spark, sf001)).select(*columns).collect()]
    found = q.discover_dependencies(spark, sf001).collect()
    assert found
    for r in found:
        chosen = [columns.index(c) for c in r["determinants"].split(",") if c]
        dependent = columns.index(r["dependent"])
        assert exceptions(rows, chosen, dependent) == r["exceptions"] <= len(rows) / 100
        for left_out in chosen:
            fewer = [i for i in chosen if i != left_out]
            assert exceptions(rows, fewer, dependent) > len(rows) / 100
