"""Validation of odd landed lines, re-deliveries and exact copies.

Every line here is made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from rebuy.operators.ingest import clean_transactions, quarantined_transactions
from rebuy.sources.landing import MissingColumnsError, bind_by_name, RAW_SCHEMA, REQUIRED_RAW_COLUMNS
from tests.fixtures import landed_frame, landed_line

CASES = [
    # (line, expected reason or None)
    (landed_line(1, 10, "31/02/2024", "10:00:00", "Hat", "10", "10", 1), "bad_datetime"),
    (landed_line(2, 10, "2024-05-14", "10:00:00", "Hat", "10", "10", 1), "bad_datetime"),
    (landed_line(3, 10, "01/02/2024", "24:00:00", "Hat", "10", "10", 1), "bad_datetime"),
    (landed_line(4, 10, "01/02/2024", "10:00:60", "Hat", "10", "10", 1), "bad_datetime"),
    (landed_line(5, 10, None, "10:00:00", "Hat", "10", "10", 1), "bad_datetime"),
    (landed_line(6, 10, "01/02/2024", "10:00:00", "Hat", "12.5", "10", 1), "bad_amount"),
    (landed_line(7, 10, "01/02/2024", "10:00:00", "Hat", "1,299.99", "10", 1), "bad_amount"),
    (landed_line(8, 10, "01/02/2024", "10:00:00", "Hat", "10", "#N/A", 1), "bad_price"),
    (landed_line(9, 10, "01/02/2024", "10:00:00", "Hat", "10", None, 1), "bad_price"),
    (landed_line(10, 10, "01/02/2024", "10:00:00", "Hat", "10", "#VALUE!", 0), "bad_quantity"),
    (landed_line(11, 10, "01/02/2024", "10:00:00", "Hat", "10", "10", None), "bad_quantity"),
    (landed_line(12, None, "01/02/2024", "10:00:00", "Hat", "10", "10", 1), "no_customer"),
    (landed_line(13, 10, "29/02/2024", "7:5:9", "Hat", None, "#VALUE!", 3), None),
    (landed_line(14, 10, "1/2/2024", "10:00:00", "  HAT ", "1,234", "617", 2,
                 device_type="Tablet"), None),
]


def test_reasons(spark):
    raw = landed_frame(spark, [c[0] for c in CASES])
    reasons = dict(quarantined_transactions(raw).select("transaction_id", "reason").collect())
    for line, expected in CASES:
        assert reasons.get(line["transaction_id"]) == expected, line
    clean = {r["transaction_id"]: r for r in clean_transactions(raw).collect()}
    assert set(clean) == {13, 14}
    assert str(clean[13]["datetime"]) == "2024-02-29 07:05:09"
    assert (clean[13]["amount_us"], clean[13]["individual_price_us"]) == (0, 0)
    assert clean[14]["amount_us"] == 1234 and clean[14]["device_type"] is None
    assert clean[14]["product"] == "  HAT "


def test_latest_landing_wins_and_copies_count_once(spark):
    early = dt.datetime(2024, 3, 1)
    late = dt.datetime(2024, 4, 1)
    rows = [
        landed_line(1, 10, "01/02/2024", "10:00:00", "Hat", "10", "10", 1,
                    source_file="f1.csv", line_number=2, ingested_at=early),
        landed_line(1, 10, "01/02/2024", "10:00:00", "Hat", "10", "10", 1,
                    source_file="f1.csv", line_number=2, ingested_at=early),
        landed_line(1, 10, "1/2/2024", "10:00:00", "Hat", "30", "15", 2,
                    source_file="f2.csv", line_number=7, ingested_at=late),
        # a valid transaction whose correction is invalid: quarantined, not cleaned
        landed_line(2, 11, "01/02/2024", "10:00:00", "Hat", "10", "10", 1,
                    source_file="f1.csv", line_number=3, ingested_at=early),
        landed_line(2, 11, "01/02/2024", "10:00:00", "Hat", "10", "10", 0,
                    source_file="f2.csv", line_number=8, ingested_at=late),
    ]
    raw = landed_frame(spark, rows)
    clean = {r["transaction_id"]: r for r in clean_transactions(raw).collect()}
    assert set(clean) == {1}
    assert (clean[1]["amount_us"], clean[1]["quantity"]) == (30, 2)
    q = quarantined_transactions(raw).collect()
    assert [(r["transaction_id"], r["reason"], r["source_file"], r["line_number"]) for r in q] == [
        (2, "bad_quantity", "f2.csv", 8)]


def test_missing_required_column_fails(spark):
    df = landed_frame(spark, [landed_line(1, 10, "01/02/2024", "10:00:00", "Hat", "10", "10", 1)])
    with pytest.raises(MissingColumnsError):
        bind_by_name(df.drop("quantity"), RAW_SCHEMA, REQUIRED_RAW_COLUMNS)


def test_preview_counts_copies_once(spark):
    from rebuy.operators.profiling import first_distinct_lines
    rows = []
    for i in range(8):
        line = landed_line(100 + i, 10, "01/02/2024", "10:00:00", "Hat", "10", "10", 1,
                           source_file="f.csv", line_number=2 + i,
                           ingested_at=dt.datetime(2024, 3, 1, 0, i))
        rows.extend([line] * (50 if i == 1 else 1))
    raw = landed_frame(spark, rows).repartition(4)
    out = first_distinct_lines(raw, 5).orderBy("position").collect()
    assert [r["position"] for r in out] == [1, 2, 3, 4, 5]
    assert [r["line_number"] for r in out] == [2, 3, 4, 5, 6]


def test_preview_keeps_large_ids_next_to_missing_ones(spark):
    from rebuy.operators.profiling import first_distinct_lines
    rows = [(9007199254740993, 1, "f", 2), (None, 1, "f", 1), (9007199254740993, 1, "f", 2)]
    raw = spark.createDataFrame(rows, "customer_id bigint, ingested_at int, source_file string, "
                                      "line_number int")
    found = first_distinct_lines(raw, 5)
    assert "Python" not in found._jdf.queryExecution().toString()
    assert [r["customer_id"] for r in found.orderBy("position").collect()] == [None, 9007199254740993]
