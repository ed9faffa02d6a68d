"""Batch upserts and streams equal the batch ingest, whatever the stops and replays."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rebuy.functions.calendar import hour_start, week_start


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="rebuy-test-")


def test_hours_and_weeks_ignore_the_session_zone(spark):
    """02:30 does not exist in New York on the day the clocks change."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = spark.sql("SELECT TIMESTAMP_NTZ '2023-03-12 02:30:00' AS t").select(
            hour_start("t").cast("string"), week_start("t").cast("string")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == ("2023-03-12 02:00:00", "2023-03-06")
