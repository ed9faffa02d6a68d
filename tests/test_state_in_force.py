"""The latest earlier event of a key against a nested loop, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from rebuy.functions.calendar import MICROS_PER_HOUR
from rebuy.operators.state_in_force import with_state_in_force


def test_matches_a_nested_loop_with_a_busy_key(spark):
    draw = random.Random(5)

    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * draw.randrange(300))

    def key():
        return draw.choice([1, 1, 1, 1, 2, 3, None])

    rows = [(i, key(), moment()) for i in range(400)] + [(400, 1, None), (401, 9, moment())]
    events = [(key(), moment(), i, draw.random() > 0.5) for i in range(200)] + [(1, None, 999, True)]
    left = spark.createDataFrame(rows, "bucket int, k int, t timestamp_ntz")
    right = spark.createDataFrame(events, "k int, t timestamp_ntz, n int, first boolean").selectExpr(
        "k", "t", "if(first, struct(t, n), null) AS one", "if(NOT first, struct(t, n), null) AS other")
    expected = set()
    for i, k, t in rows:
        known = [e for e in events if k is not None and t is not None and e[0] == k and e[1] and e[1] <= t]
        best = [max((e[1:3] for e in known if e[3] == side), default=(None, None))[1]
                for side in (True, False)]
        expected.add((i, k, t, *best))
    for width in (MICROS_PER_HOUR, 24 * MICROS_PER_HOUR):
        found = with_state_in_force(left, right, ["one", "other"], "k", "t", width)
        assert found.columns == ["bucket", "k", "t", "one", "other"]
        got = [tuple(r) for r in found.selectExpr("bucket", "k", "t", "one.n", "other.n").collect()]
        assert len(got) == len(rows) and set(got) == expected
