"""Loading the shop's tables from a data folder.

A data folder holds one parquet table per name (``raw_transactions``,
``landing_files``, ``model_scores``).  Every job takes the folder as an
argument; nothing here names a particular location.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from rebuy.operators.datasets import feature_datasets, labelled_rows
from rebuy.operators.ingest import clean_transactions
from rebuy.operators.timeline import customer_timeline
from rebuy.session import WRITTEN_COMPRESSION, path_join, size_shuffles, work_dir
from rebuy.sources.landing import read_landed_lines, read_manifest, read_model_scores


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def input_files(spark: SparkSession, path: str) -> list:
    """The status of every file under ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it, found = fs.listFiles(hpath, True), []
    while it.hasNext():
        found.append(it.next())
    return found


def landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed order lines, declared schema; shuffles are sized for them."""
    path = table_path(data_dir, "raw_transactions")
    size_shuffles(spark, sum(f.getLen() for f in input_files(spark, path)))
    return read_landed_lines(spark, path)


def manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_manifest(spark, table_path(data_dir, "landing_files"))


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_model_scores(spark, table_path(data_dir, "model_scores"))


def input_fingerprint(spark: SparkSession, path: str) -> str:
    """Paths, sizes and modification times of the files under ``path``."""
    parts = [f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}"
             for st in input_files(spark, path)]
    return hashlib.sha1("|".join(sorted(parts)).encode()).hexdigest()


# Written derived tables of this session: (kind, input fingerprint, params) -> path.
_WRITTEN: dict[tuple, str] = {}


def _written(spark: SparkSession, kind: str, data_dir: str, params: dict, build) -> DataFrame:
    """A derived table written once per session and input version, then read back.

    Later calls with the same landed files (same paths, sizes and
    modification times) and parameters read the written table instead of
    recomputing it; changed input gives a new fingerprint and a new table.
    """
    key = (kind, id(spark.sparkContext), input_fingerprint(spark, table_path(data_dir, "raw_transactions")),
           tuple(sorted(params.items())))
    path = _WRITTEN.get(key)
    if path is not None:
        try:
            return spark.read.parquet(path)
        except AnalysisException:
            _WRITTEN.pop(key, None)
    path = work_dir(spark, kind)
    build().write.mode("overwrite").parquet(path, compression=WRITTEN_COMPRESSION)
    _WRITTEN[key] = path
    return spark.read.parquet(path)


def clean(spark: SparkSession, data_dir: str, written: bool = False) -> DataFrame:
    """The clean transaction table derived from the landed lines.

    With ``written`` the table is written once under the checkpoint folder
    and read back, for plans that read it more than once (the split cutoffs
    are an aggregate over all clean rows, read again for the split itself).
    """
    if written:
        return _written(spark, "clean", data_dir, {},
                        lambda: clean_transactions(landed(spark, data_dir)))
    return clean_transactions(landed(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, written: bool = False, history: bool = False,
             **params) -> DataFrame:
    """Clean rows with split, label and per-customer series columns.

    The written table has the columns about earlier orders only with ``history``.
    """
    if not written:
        return labelled_rows(clean(spark, data_dir, written=True), **params)

    def build() -> DataFrame:
        rows = labelled(spark, data_dir, **params)
        return rows if history else rows.drop(*[c for c in rows.columns if c.startswith("prior_")])

    return _written(spark, "history" if history else "labelled", data_dir, params, build)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instant, split and label of each clean order, written once."""
    return _written(spark, "labels", data_dir, {}, lambda: labelled(spark, data_dir).select(
        "transaction_id", "target", "split", "datetime", "_u"))


def timeline(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Clean rows with their label and the gaps to the orders around them, written once."""
    def build() -> DataFrame:
        orders = clean(spark, data_dir, written=True)
        return customer_timeline(orders, **params).select(
            *orders.columns, "_u", "target", "next_gap_micros", "days_since_last_order")

    return _written(spark, "timeline", data_dir, params, build)


def datasets(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """The four model datasets (one row per dataset and transaction).

    The labelled rows feed both the encoding fit and the datasets, so they
    are written once and read twice.
    """
    return feature_datasets(labelled(spark, data_dir, written=True, **params))
