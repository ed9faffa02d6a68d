"""Small landed tables built by the tests.

All rows here are made up for the tests: invented customers, products and
landing files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rebuy.sources.landing import RAW_COLUMNS, RAW_SCHEMA

# (transaction_id, customer_id, date, time, product, amount_us, individual_price_us, quantity)
GOLDEN_LINES = [
    (1, 1, "01/01/2024", "09:00:00", "Shirt", "2,400", "1,200", 2),
    (2, 1, "02/01/2024", "08:59:59", "Shirt", "200", "#VALUE!", 3),
    (3, 1, "02/03/2024", "08:59:59", "Hat", "100", "100", 1),
    (4, 2, "6/1/2024", "17:59:59", "Hat", None, "#VALUE!", 4),
    (5, 2, "06/03/2024", "18:00:00", "Shirt", "30", "30", 1),
    (6, 2, "30/04/2024", "12:00:00", "Hat", "60", "30", 2),
    (7, 3, "14/01/2024", "10:00:00", "Hat", "10", "10", 1),
    (8, 3, "14/01/2024", "10:00:00", "Shirt", "20", "20", 1),
    (9, 4, "15/02/2024", "11:59:59", "Hat", "40", "40", 1),
    (10, 4, "15/02/2024", "12:00:00", "Bag", "80", "80", 1),
    (11, 4, "22/02/2024", "12:00:00", "Shirt", "120", "60", 2),
    (12, 4, "29/02/2024", "12:00:00", "Hat", "160", "80", 2),
    (13, 5, "20/02/2024", "7:05:09", "Hat", "50", "50", 1),
    (14, 6, "25/02/2024", "23:59:59", "Bag", "70", "70", 1),
    (15, 7, "10/01/2024", "13:00:00", "Shirt", "10", "10", 1),
    (16, 7, "10/01/2024", "13:00:00", "Hat", "20", "20", 1),
    (17, 7, "20/01/2024", "12:00:00", "Hat", "30", "30", 1),
]

# transaction_id -> (amount, price, gap, working, weekend, target, split,
#                    product_encoded, train avg_bill, full avg_bill)
GOLDEN_EXPECTED = {
    1: (2400, 1200, 0, 1, 0, 1, "train", 0.75, 1300, 900),
    2: (200, 66, 0, 0, 0, 1, "train", 0.75, 1300, 900),
    3: (100, 100, 60, 0, 1, 0, "tail", 0.4, 1300, 900),
    4: (0, 0, 0, 1, 1, 0, "train", 0.4, 0, 30),
    5: (30, 30, 60, 0, 0, 1, "tail", 0.75, 0, 30),
    6: (60, 30, 54, 1, 0, 0, "tail", 0.4, 0, 30),
    7: (10, 10, 0, 1, 1, 0, "train", 0.4, 15, 15),
    8: (20, 20, 0, 1, 1, 0, "train", 0.75, 15, 15),
    9: (40, 40, 0, 1, 0, 1, "train", 0.4, 40, 100),
    10: (80, 80, 0, 1, 0, 1, "val", 5 / 9, 40, 100),
    11: (120, 60, 7, 1, 0, 1, "test", 0.75, 40, 100),
    12: (160, 80, 7, 1, 0, 0, "tail", 0.4, 40, 100),
    13: (50, 50, 0, 0, 0, 0, "val", 0.4, 0, 50),
    14: (70, 70, 0, 0, 1, 0, "test", 5 / 9, 0, 70),
    15: (10, 10, 0, 1, 0, 1, "train", 0.75, 20, 20),
    16: (20, 20, 0, 1, 0, 1, "train", 0.4, 20, 20),
    17: (30, 30, 9, 1, 1, 0, "train", 0.4, 20, 20),
}

LANDED_AT = dt.datetime(2024, 5, 1, 0, 0, 0)


def landed_line(transaction_id, customer_id, date, time, product, amount, price, quantity,
                source_file="landing/test/a.csv", line_number=None, ingested_at=LANDED_AT,
                **overrides) -> dict:
    """One landed line with constant padding for the columns a test does not set."""
    row = {
        "transaction_id": transaction_id, "customer_id": customer_id, "date": date, "time": time,
        "product": product, "category": "Apparel", "gender": "Female", "device_type": "Web",
        "delivery_type": "Normal Delivery", "customer_login_type": "Member",
        "state": "Washington", "state_1": "Washington", "country": "United States",
        "city": "Tacoma", "year_month": "2024-01", "transaction_result": 1,
        "amount_us": amount, "individual_price_us": price, "quantity": quantity,
        "source_file": source_file,
        "line_number": line_number if line_number is not None else transaction_id + 1,
        "ingested_at": ingested_at,
    }
    row.update(overrides)
    return row


def landed_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame([tuple(r[c] for c in RAW_COLUMNS) for r in rows], RAW_SCHEMA)


def golden_raw(spark: SparkSession) -> DataFrame:
    return landed_frame(spark, [landed_line(*line) for line in GOLDEN_LINES])
