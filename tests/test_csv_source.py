"""Reading the shop's CSV exports: headers, missing values, quoted line breaks and
files that are read in many ranges.

The files are made up for the tests.
"""

from __future__ import annotations

import csv
import io
import random

import pytest

from rebuy.operators.ingest import clean_transactions
from rebuy.plans.jobs import ingest_exports_job
from rebuy.sources.csv_exports import NULL_TEXTS, read_csv_exports
from rebuy.sources.landing import BUSINESS_COLUMNS, RAW_COLUMNS, MissingColumnsError

HEADER = ("Transaction_id,customer_id,Date,Time,Product,Category,Gender,Device_Type,Delivery_Type,"
          "Customer_Login_type,State,State,Country,City,Year_Month,Transaction_Result,Amount US$,"
          "Individual_Price_US$,Quantity")
LINES = [
    '101,7,01/01/2024,09:00:00,Shirt,Apparel,Male,Web,Normal Delivery,Member,Washington,Washington,'
    'United States,Tacoma,2024-01,1,"2,400","1,200",2',
    '102,7,2/1/2024,8:59:59,Hat,Apparel,Male,Mobile,one-day deliver,Member,Washington,Washington,'
    'United States,Tacoma,2024-01,NA,200,#VALUE!,3',
    '103,#N/A,02/03/2024,08:59:59,Hat,Apparel,Female,Tablet,Normal Delivery,Guest,New York,New York,'
    'United States,Albany,2024-03,0,,#N/A,1',
]


def test_reads_export(spark, tmp_path):
    (tmp_path / "export.csv").write_text("\n".join([HEADER] + LINES) + "\n")
    df = read_csv_exports(spark, str(tmp_path))
    assert df.columns == [*RAW_COLUMNS, "problem"]
    rows = {r["transaction_id"]: r for r in df.collect()}
    assert set(rows) == {101, 102, 103}
    assert rows[101]["state_1"] == "Washington" and rows[101]["amount_us"] == "2,400"
    assert rows[102]["transaction_result"] is None
    assert rows[103]["customer_id"] is None and rows[103]["amount_us"] is None
    assert rows[103]["individual_price_us"] is None
    assert sorted(r["line_number"] for r in rows.values()) == [2, 3, 4]
    clean = {r["transaction_id"]: r for r in clean_transactions(df).collect()}
    assert set(clean) == {101, 102}
    assert clean[102]["individual_price_us"] == 66 and clean[102]["device_type"] == 1


def test_records_survive_any_range_border(spark, tmp_path):
    rng = random.Random(8)
    texts = ['plain', ' spaced ', 'a,b', 'say "hi"', 'two\nlines', 'dos\r\nlines', '\n\n', '"', '\n"\n',
             'é' * 40, *sorted(NULL_TEXTS)]
    wanted, out = {}, io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    out.write(HEADER + "\n")
    for i in range(1, 400):
        row = [i, 7, "01/01/2024", "09:00:00", *(rng.choice(texts) for _ in range(11)), 1, "5", "5", 1]
        writer.writerow(row)
        out.write(rng.choice(["", "", "\n", "\r\n\n"]))
        wanted[i] = [None if str(v) in NULL_TEXTS else str(v) for v in row]
    (tmp_path / "a.csv").write_bytes(out.getvalue().encode())
    # Another order of columns, and records that end as on Windows.
    (tmp_path / "b.csv").write_bytes((
        ",".join(reversed(HEADER.split(","))) + ",Note\r\n" + '1,5,5,1,,,,"B\n2",A,,,,,,Hat,09:00:00,'
        '01/01/2024,7,900,x\r\n').encode())
    for size in ("200", "1000", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        try:
            rows = {r["transaction_id"]: r for r in read_csv_exports(spark, str(tmp_path)).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
            spark.conf.unset("spark.sql.files.openCostInBytes")
        other = rows.pop(900)
        assert (other["state"], other["state_1"], other["product"]) == ("B\n2", "A", "Hat")
        assert other["problem"] is None
        assert {i: [None if r[c] is None else str(r[c]) for c in BUSINESS_COLUMNS]
                for i, r in rows.items()} == wanted
        assert {r["problem"] for r in rows.values()} == {None}


def test_unreadable_records_are_set_apart(spark, tmp_path):
    lines = [HEADER, LINES[0], "104,7,01/01/2024", "x" + LINES[1], LINES[2]]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    clean = ingest_exports_job(spark, str(tmp_path / "export.csv"), str(tmp_path / "out"))
    assert [r["transaction_id"] for r in clean.collect()] == [101]
    apart = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r["transaction_id"] or 0, r["reason"], r["line_number"]) for r in apart) == [
        (0, "no_transaction_id", 4), (103, "bad_price", 5), (104, "wrong_number_of_fields", 3)]


def test_a_missing_column_fails_the_read(spark, tmp_path):
    (tmp_path / "export.csv").write_text(HEADER.replace("Quantity", "Count") + "\n" + LINES[0])
    with pytest.raises(MissingColumnsError, match="quantity"):
        read_csv_exports(spark, str(tmp_path))
