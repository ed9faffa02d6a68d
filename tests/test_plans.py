"""Physical plans: native expressions only, pruned scans, no single-task windows
over order rows, and the ingest's one shuffle on the transaction key."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from rebuy.operators.evaluation import current_scores
from rebuy.operators.quality import quality_report
from rebuy.plans import queries as Q
from rebuy.plans import tables
from rebuy.session import INPUT_BYTES_PER_PARTITION, MERGED_PARTITION_BYTES, size_shuffles


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark, sf0001):
    for fn in (Q.repeat_label, Q.build_feature_datasets, Q.roc_auc, Q.value_counts,
               Q.label_revisions, Q.redelivery_report):
        text = plan(fn(spark, sf0001))
        assert "EvalPython" not in text and "PythonUDF" not in text, fn.__name__


def test_scan_is_pruned(spark, sf0001):
    text = plan(tables.landed(spark, sf0001).select("transaction_id", "ingested_at"))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text) or re.search(r"struct<([^>]*)>", text)
    assert schema is not None
    assert set(f.split(":")[0] for f in schema.group(1).split(",")) == {"transaction_id",
                                                                         "ingested_at"}


def test_order_windows_are_partitioned(spark, sf0001):
    text = plan(Q.point_in_time_customer_features(spark, sf0001))
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", text)
    assert windows, text
    for partition_spec in windows:
        assert partition_spec.strip(), "window without partition keys"


def test_ingest_shuffles_once_on_the_key(spark, sf0001):
    text = plan(Q.ingest_raw_transactions(spark, sf0001))
    exchanges = re.findall(r"Exchange (hashpartitioning\([^)]*\))", text)
    assert len(exchanges) == 1 and "transaction_id" in exchanges[0]


def test_shuffles_grow_with_the_input(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8")
    part = INPUT_BYTES_PER_PARTITION
    rows = session.range(100_000)

    def partitions(input_bytes: int) -> int:
        size_shuffles(session, input_bytes)
        text = plan(rows.groupBy(F.col("id") % 7).count())
        return int(re.search(r"hashpartitioning\(.*?, (\d+)\)", text).group(1))

    assert [partitions(n * part) for n in (2, 300, 50)] == [8, 300, 300]


def test_lines_are_dealt_out_before_they_are_grouped(spark, sf0001):
    text = plan(Q.duplicate_count(spark, sf0001))
    assert "REPARTITION_BY_COL" in text


def test_tasks_stay_small_for_every_input(spark):
    session = spark.newSession()
    size_shuffles(session, 1)
    for size in ("spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.files.maxPartitionBytes"):
        assert session.conf.get(size) == f"{MERGED_PARTITION_BYTES}b"


def test_lines_are_cleaned_before_their_shuffle(spark, sf0001):
    text = plan(Q.ingest_raw_transactions(spark, sf0001))
    after, before = text.split("Exchange", 1)
    assert "regexp_replace" in before and "regexp_replace" not in after


def test_lines_are_not_sorted_before_their_shuffle(spark, sf0001):
    text = plan(Q.ingest_raw_transactions(spark, sf0001))
    after, before = text.split("Exchange", 1)
    assert "Sort" in after and "Sort" not in before


def test_scores_are_not_sorted_before_their_shuffle(spark, sf0001):
    text = plan(current_scores(tables.scores(spark, sf0001)))
    after, before = text.split("Exchange", 1)
    assert "SortAggregate" in after and "Sort" not in before


def test_written_labels_leave_out_customer_totals(spark, sf0001):
    for table in (tables.timeline(spark, sf0001), tables.labels(spark, sf0001)):
        assert not [c for c in table.columns if c.startswith(("cust_", "train_", "prior_"))]


def test_only_repeated_rows_are_compared_in_full(spark):
    rows = spark.createDataFrame([("train", 1, None), ("train", 1, None), ("train", 2, 3), ("val", 1, None)],
                                 "dataset string, a int, b int")
    report = quality_report(rows, ["a", "b"], dataset_names=["train", "val"])
    found = {r["dataset"]: r["violations"] for r in report.filter("check = 'duplicates'").collect()}
    assert found == {"train": 1, "val": 0}
    assert "xxhash64" in plan(report)
