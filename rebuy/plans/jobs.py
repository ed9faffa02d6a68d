"""Batch jobs that write tables.

Each job reads the landed tables from a data folder and writes its outputs
under an output folder.  Intermediate tables that several stages read are
written once under the shared checkpoint folder.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from rebuy.operators.datasets import DATASET_COLUMNS, feature_datasets, labelled_rows
from rebuy.operators.encoding import target_encoding_fit
from rebuy.operators.ingest import as_of, write_export_ingest, write_ingest
from rebuy.operators.landing_audit import reconcile_landing_files
from rebuy.operators.quality import gate_status, quality_report
from rebuy.plans import modeling, tables
from rebuy.session import materialize, path_join
from rebuy.sources.csv_exports import read_csv_exports

log = logging.getLogger(__name__)

# Days after an order in which a repeat counts for the monitored labels.
HORIZON_DAYS = 60


def ingest_job(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write ``clean_transactions`` and ``quarantine`` from the landed lines."""
    write_ingest(tables.landed(spark, data_dir), path_join(out_dir, "clean_transactions"),
                 path_join(out_dir, "quarantine"))


def ingest_exports_job(spark: SparkSession, csv_path: str, out_dir: str) -> DataFrame:
    """Write ``clean_transactions`` and ``quarantine`` from the shop's CSV exports."""
    clean = path_join(out_dir, "clean_transactions")
    write_export_ingest(read_csv_exports(spark, csv_path), clean, path_join(out_dir, "quarantine"))
    return spark.read.parquet(clean)


def snapshot_job(spark: SparkSession, data_dir: str, out_dir: str, moment: str) -> str:
    """Write the clean table as it stood at ``moment`` to its own folder."""
    name = "clean_as_of_" + moment.replace(" ", "T").replace(":", "")
    write_ingest(as_of(tables.landed(spark, data_dir), moment), path_join(out_dir, name),
                 path_join(out_dir, name + "_quarantine"))
    return path_join(out_dir, name)


def reconcile_job(spark: SparkSession, data_dir: str, out_dir: str) -> bool:
    """Write the file reconciliation; returns True when a file is missing or miscounted."""
    rec = reconcile_landing_files(tables.landed(spark, data_dir), tables.manifest(spark, data_dir))
    path = path_join(out_dir, "landing_reconciliation")
    rec.write.mode("overwrite").parquet(path)
    flagged = (spark.read.parquet(path).filter(F.col("status").isin("missing", "count_mismatch"))
               .limit(1).count() > 0)
    if flagged:
        log.warning("landing reconciliation found missing or miscounted files")
    return flagged


def features_job(spark: SparkSession, data_dir: str, out_dir: str, **params) -> DataFrame:
    """Write the four datasets (partitioned by dataset), the gate report with
    pass/fail per dataset, and the fitted encodings and customer profiles."""
    clean = tables.clean(spark, data_dir, written=True)
    labelled = materialize(labelled_rows(clean, **params), "labelled")
    fit = target_encoding_fit(labelled.filter(F.col("split") == "train"))
    fit.write.mode("overwrite").parquet(path_join(out_dir, "target_encodings"))
    fit = spark.read.parquet(path_join(out_dir, "target_encodings"))
    profiles = labelled.filter(F.col("train_rows") > 0).groupBy("customer_id").agg(
        F.first("train_rows").alias("customer_num_of_transactions"),
        (F.first("train_gap_sum") / F.first("train_rows")).alias("average_days_between_orders"),
        (F.first("train_sum_bill") / F.first("train_rows")).alias("customer_avg_bill"),
        (F.first("train_sum_price") / F.first("train_rows")).alias("customer_avg_price_per_item"),
        (F.first("train_sum_qty") / F.first("train_rows")).alias("customer_avg_quantity"))
    profiles.write.mode("overwrite").parquet(path_join(out_dir, "customer_profiles"))
    ds = feature_datasets(labelled, fit).select(*DATASET_COLUMNS)
    ds_path = path_join(out_dir, "feature_datasets")
    ds.write.mode("overwrite").partitionBy("dataset").parquet(ds_path)
    written = spark.read.parquet(ds_path)
    report = quality_report(written, DATASET_COLUMNS[1:])
    report.write.mode("overwrite").parquet(path_join(out_dir, "quality_gates"))
    status = gate_status(spark.read.parquet(path_join(out_dir, "quality_gates")))
    status.write.mode("overwrite").parquet(path_join(out_dir, "quality_status"))
    return spark.read.parquet(path_join(out_dir, "quality_status"))


def train_job(spark: SparkSession, data_dir: str, out_dir: str, **params) -> DataFrame:
    """Tune, select, refit and save the champion; write the metrics table."""
    store = path_join(out_dir, "models")
    rows = modeling.select_and_refit(spark, data_dir, store=store, **params)
    cols = ["model", "best_params", "cv_auc", "val_roc_auc", "val_log_loss", "champion",
            "test_roc_auc", "test_log_loss"]
    metrics = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows],
                                    modeling._SELECTION_SCHEMA)
    metrics.write.mode("overwrite").parquet(path_join(out_dir, "model_metrics"))
    return metrics


def score_job(spark: SparkSession, data_dir: str, scores_path: str, version: str,
              store: str | None = None) -> None:
    """Append the champion's probabilities for every clean order to the scores table."""
    family, model = modeling.load_champion(spark, data_dir, store)
    ds = tables.datasets(spark, data_dir).filter(F.col("dataset") == "full")
    scored = modeling.score_with(model, family, ds, version, datetime.utcnow())
    scored.write.mode("append").parquet(scores_path)


def monitor_job(spark: SparkSession, data_dir: str, monitor_path: str) -> None:
    """Append the weekly ROC-AUC and log-loss of each model to the monitoring table.

    A week is appended once, when the labels of all its orders are complete.
    """
    from rebuy.plans.queries import monitor_model_scores
    latest = tables.labelled(spark, data_dir, written=True).agg(F.max("datetime")).collect()[0][0]
    weekly = monitor_model_scores(spark, data_dir).filter(
        F.date_add("week_start", 7 + HORIZON_DAYS) <= F.lit(latest).cast("date"))
    try:
        seen = spark.read.parquet(monitor_path).select("model", "week_start")
        weekly = weekly.join(seen, ["model", "week_start"], "left_anti")
    except AnalysisException:
        pass
    weekly.write.mode("append").parquet(monitor_path)
