"""Which amounts, dates and times of landed lines are taken."""

from __future__ import annotations

from pyspark.sql import functions as F

from rebuy.functions import cleaning as C


def test_whole_number_texts(spark):
    texts = {"0000000000000000000012": 12, "1234567890123456789": 1234567890123456789, "1,234": 1234,
             "10\n": None, "9223372036854775808": None, "1.5": None, "": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.when(C.is_whole_number_text("t"), C.clean_amount("t")).alias("n")).collect()
    assert {r["t"]: r["n"] for r in rows} == texts


def test_final_line_breaks_are_no_part_of_an_instant(spark):
    rows = spark.createDataFrame([("01/01/2024", "1:02:03"), ("01/01/2024\n", "1:02:03"),
                                  ("01/01/2024", "1:02:03\n")], "d string, t string")
    assert [r[0] is not None for r in rows.select(C.order_instant("d", "t")).collect()] == [
        True, False, False]
