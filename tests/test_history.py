"""Transaction versions: the table of any moment can be read from the history.

Built rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebuy.operators.history import transaction_history, versions_at
from rebuy.plans import queries as q
from tests.fixtures import landed_frame, landed_line


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 5, day)


def test_versions_end_at_changes_and_invalid_landings(spark):
    line = (1, 1, "01/01/2024", "09:00:00", "Shirt")
    rows = [landed_line(*line, amount, "5", quantity, line_number=n, ingested_at=at(day))
            for n, (day, amount, quantity) in enumerate([
                (1, "10", 2), (1, "11", 2),   # the later line of one moment counts
                (2, "0,011", 2),              # equal once cleaned
                (3, "12", 2), (4, "12", 0),   # invalid: ends the version
                (5, "12", 2), (6, "12", None)], start=2)]
    history = transaction_history(landed_frame(spark, rows + rows[:3])).orderBy("valid_from").collect()
    assert [(r["valid_from"], r["valid_to"], r["amount_us"]) for r in history] == [
        (at(1), at(3), 11), (at(3), at(4), 12), (at(5), at(6), 12)]


@pytest.mark.parametrize("moment", ["2023-02-01 00:00:00", "2024-06-30 23:59:59", None])
def test_history_gives_back_past_tables(spark, sf0001, moment):
    history = q.transaction_history(spark, sf0001)
    assert history.groupBy("transaction_id", "valid_from").count().filter("count > 1").isEmpty()
    if moment is None:
        then, expected = history.filter("valid_to IS NULL"), q.ingest_raw_transactions(spark, sf0001)
    else:
        then, expected = versions_at(history, moment), q.as_of_clean_snapshot(spark, sf0001, moment)
    then, expected = then.drop("valid_from", "valid_to"), expected.drop("ingested_at")
    assert then.columns == expected.columns
    assert expected.count() > 0
    assert then.exceptAll(expected).isEmpty() and expected.exceptAll(then).isEmpty()


def test_large_amounts_do_not_end_the_job(spark):
    """Sums of valid amounts may pass 64 bits."""
    from rebuy.operators.timeline import customer_aggregates, customer_timeline
    from rebuy.operators.ingest import clean_transactions
    most = str(2 ** 63 - 1)
    rows = [landed_line(i, 1, f"0{i}/01/2024", "09:00:00", "Shirt", most, "1", 1) for i in (1, 2, 3)]
    timeline = customer_timeline(clean_transactions(landed_frame(spark, rows)), train_flag=F.lit(True))
    means = timeline.select(*customer_aggregates("train"), "prior_sum_bill").collect()
    assert {r["customer_avg_bill"] for r in means} == {float(2 ** 63)}
    assert max(r["prior_sum_bill"] for r in means) == float(2 ** 64)
