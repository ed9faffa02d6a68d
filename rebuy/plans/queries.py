"""Named queries over a data folder.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame with
the documented columns.  They read the folder's tables and derive everything
else with Spark, so their work grows with the tables.  The heavier jobs that
also write tables live in ``rebuy.plans.jobs``; these functions return what
those jobs compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import epoch_micros, is_weekend, is_working_time, month_name
from rebuy.operators import datasets as ds_ops
from rebuy.operators import evaluation as ev
from rebuy.operators import history
from rebuy.operators import landing_audit as audit
from rebuy.operators import profiling as prof
from rebuy.operators import reports
from rebuy.operators.dependencies import minimal_dependencies
from rebuy.operators.encoding import ENCODED_COLUMNS, target_encoding_fit
from rebuy.operators.ingest import (as_of, clean_transactions, clean_with_repair_flag,
                                    quarantined_transactions)
from rebuy.operators.quality import quality_report
from rebuy.operators.snapshot_diff import snapshot_changes
from rebuy.operators.splits import label_rate_by_split, split_cutoffs, split_sizes, time_split
from rebuy.operators.timeline import (aggregate_exprs, customer_aggregates, customer_timeline,
                                     point_in_time_columns)
from rebuy.plans import tables
from rebuy.session import materialize
from rebuy.sources.landing import BUSINESS_COLUMNS

# Default moment of the reproducible snapshot.
DEFAULT_AS_OF = "2024-06-30 23:59:59"


# ---------------------------------------------------------------- ingest

def ingest_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean transaction table: current valid version per transaction."""
    return tables.clean(spark, data_dir)


def quarantined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions whose current version fails validation, with the reason."""
    return quarantined_transactions(tables.landed(spark, data_dir))


def as_of_clean_snapshot(spark: SparkSession, data_dir: str,
                         moment: str = DEFAULT_AS_OF) -> DataFrame:
    """The clean table rebuilt from the lines landed by ``moment``."""
    return clean_transactions(as_of(tables.landed(spark, data_dir), moment))


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each clean transaction with the span in which it was current."""
    return materialize(history.transaction_history(tables.landed(spark, data_dir)), "history")


def training_set_diff(spark: SparkSession, data_dir: str, before: str = DEFAULT_AS_OF,
                      after: str = "2024-12-31 23:59:59") -> DataFrame:
    """Labelled orders added, removed or changed between two training dates.

    Each side is the clean table as it stood then, labelled from its own orders alone.
    """
    def labelled(moment: str) -> DataFrame:
        clean = as_of_clean_snapshot(spark, data_dir, moment)
        return customer_timeline(clean).select(*clean.columns, "target")

    changes = snapshot_changes(labelled(before), labelled(after), "transaction_id", ["ingested_at"])
    return changes.select("transaction_id", "change", "changed_columns",
                          F.col("before.target").alias("target_before"),
                          F.col("after.target").alias("target_after"))


# ---------------------------------------------------------------- labels and splits

def repeat_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean order labelled 1 when the customer orders again within 60 days."""
    tl = customer_timeline(tables.clean(spark, data_dir, written=True))
    return tl.select("transaction_id", "customer_id", "datetime", "target")


def days_since_last_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole days since the customer's previous order (0 for the first)."""
    tl = customer_timeline(tables.clean(spark, data_dir, written=True))
    return tl.select("transaction_id", "days_since_last_order")


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working-hours and weekend flags, month, year and month name of each order."""
    c = tables.clean(spark, data_dir)
    return c.select("transaction_id",
                    is_working_time("datetime").alias("is_working_time"),
                    is_weekend("datetime").alias("is_weekend"),
                    F.month("datetime").alias("month"), F.year("datetime").alias("year"),
                    month_name("datetime").alias("month_name"))


def split_cutoffs_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three cutoffs derived from the latest order."""
    return split_cutoffs(tables.clean(spark, data_dir))


def time_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean order's split: train, val, test or tail."""
    c = tables.clean(spark, data_dir, written=True)
    return time_split(c, split_cutoffs(c)).select("transaction_id", "datetime", "split")


def split_sizes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per split and their share of all clean orders."""
    c = tables.clean(spark, data_dir, written=True)
    return split_sizes(time_split(c, split_cutoffs(c)))


def label_rate_by_split_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of orders followed by another within 60 days, per split."""
    return label_rate_by_split(tables.labelled(spark, data_dir))


# ---------------------------------------------------------------- order and skew


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` distinct landed lines in landing order (copies once)."""
    return prof.first_distinct_lines(tables.landed(spark, data_dir), n)


def hot_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` customers with the most clean orders and their share."""
    per_customer = (tables.clean(spark, data_dir, written=True).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("transactions")))
    total = per_customer.select(F.sum("transactions")).scalar()
    top = per_customer.orderBy(F.desc("transactions"), "customer_id").limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("transactions"), "customer_id")))
    return ranked.select("customer_id", "transactions", (F.col("transactions") / total).alias("share"),
                         F.col("rank").cast("int"))


# ---------------------------------------------------------------- customer features

def point_in_time_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """History features of each order from strictly earlier orders only."""
    tl = customer_timeline(tables.clean(spark, data_dir, written=True))
    return tl.select("transaction_id", *point_in_time_columns())


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer count and means over the customer's training orders."""
    lab = tables.labelled(spark, data_dir)
    return (lab.filter(F.col("split") == "train").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("customer_num_of_transactions"),
        F.avg("days_since_last_order").alias("average_days_between_orders"),
        F.avg("amount_us").alias("customer_avg_bill"),
        F.avg("individual_price_us").alias("customer_avg_price_per_item"),
        F.avg("quantity").alias("customer_avg_quantity")))


def train_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer's training aggregates on each of its training rows."""
    lab = tables.labelled(spark, data_dir)
    return lab.filter(F.col("split") == "train").select(
        "transaction_id", "customer_id", *customer_aggregates("train"))


def customer_profile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test orders with their customer's training aggregates (0 if unseen)."""
    lab = tables.labelled(spark, data_dir)
    cols = [F.coalesce(expr, F.lit(0).cast(expr_type)).alias(name)
            for (name, expr), expr_type in zip(aggregate_exprs("train").items(),
                                               ["bigint", "double", "double", "double", "double"])]
    return lab.filter(F.col("split").isin("val", "test")).select("transaction_id", "split", *cols)


def full_dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customer aggregates over every clean order of the customer."""
    tl = customer_timeline(tables.clean(spark, data_dir, written=True))
    return tl.select("transaction_id", "customer_id", *customer_aggregates("cust"))


# ---------------------------------------------------------------- encoding and datasets

def target_encoding_fit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label means of product, state, category and login type on train, plus the prior."""
    lab = tables.labelled(spark, data_dir)
    return target_encoding_fit(lab.filter(F.col("split") == "train"))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four encodings of each row of each dataset."""
    d = tables.datasets(spark, data_dir)
    return d.select("dataset", "transaction_id", *[f"{c}_encoded" for c in ENCODED_COLUMNS])


def build_feature_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, val, test and full model datasets with 22 features and the label."""
    return tables.datasets(spark, data_dir).select(*ds_ops.DATASET_COLUMNS)


def feature_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated rows, nulls and non-numeric columns of each dataset."""
    d = tables.datasets(spark, data_dir)
    checked = ds_ops.DATASET_COLUMNS[1:]
    return quality_report(d, checked)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dataset row's 22 features as one ordered array of doubles, with its label."""
    return ds_ops.feature_matrix(tables.datasets(spark, data_dir))


def train_val_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and val rows stacked for the champion's refit."""
    d = ds_ops.train_val_union(tables.datasets(spark, data_dir))
    return d.select("dataset", "transaction_id", F.col("target").alias("label"))


# ---------------------------------------------------------------- profiling

_PROFILED = ["product", "category", "gender", "device_type", "state", "customer_login_type"]
_DEPENDENCIES = [("state", "city"), ("state", "state_1"), ("product", "category"),
                 ("customer_id", "gender"), ("customer_id", "state"),
                 ("customer_id", "customer_login_type")]
DESCRIPTIVE_COLUMNS = ["product", "category", "gender", "device_type", "delivery_type",
                       "customer_login_type", "state", "state_1", "country", "city", "year_month",
                       "transaction_result"]
_DESCRIBED = ["transaction_id", "customer_id", "device_type", "delivery_type",
              "transaction_result", "amount_us", "individual_price_us", "quantity"]


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the landed lines and of the clean table."""
    return prof.table_shape({"raw": tables.landed(spark, data_dir),
                             "clean": tables.clean(spark, data_dir)})


def column_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type as read and non-null count of each landed column."""
    return prof.column_info(tables.landed(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per landed column, before cleaning."""
    return prof.null_counts(tables.landed(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats of whole landed rows and repeats of the business columns."""
    return prof.duplicate_count(tables.landed(spark, data_dir), BUSINESS_COLUMNS)


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per clean column."""
    return prof.distinct_counts(tables.clean(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct values per clean column (small counts exact)."""
    return prof.approx_distinct_counts(tables.clean(spark, data_dir, written=True))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of numeric columns and the order instant."""
    return prof.numeric_summary(tables.clean(spark, data_dir, written=True), _DESCRIBED, ["datetime"])


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles of amount, unit price, quantity and day gap within 1% rank error."""
    tl = customer_timeline(tables.clean(spark, data_dir, written=True))
    return prof.approx_quartiles(tl, ["amount_us", "individual_price_us", "quantity",
                                      "days_since_last_order"])


def columns_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the repeated state column equals the state column on every line."""
    return prof.columns_equal(tables.landed(spark, data_dir), "state", "state_1")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each value of the categorical columns."""
    return prof.value_counts(prof.current_rows(tables.landed(spark, data_dir)), _PROFILED)


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per calendar month with its name and display position."""
    return prof.monthly_counts(tables.clean(spark, data_dir))


def monthly_average_by_month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly order count per month name across years."""
    return prof.monthly_average_by_month_name(prof.monthly_counts(tables.clean(spark, data_dir)))


def dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each determinant column fixes its dependent column."""
    return prof.dependency_check(prof.current_rows(tables.landed(spark, data_dir)), _DEPENDENCIES)


def discover_dependencies(spark: SparkSession, data_dir: str, tolerance: float = 0.01) -> DataFrame:
    """Every smallest set of descriptive columns that determines another one."""
    return minimal_dependencies(prof.current_rows(tables.landed(spark, data_dir)),
                                DESCRIPTIVE_COLUMNS, tolerance)


def gender_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose current rows carry both genders."""
    return prof.gender_conflicts(prof.current_rows(tables.landed(spark, data_dir)))


# ---------------------------------------------------------------- landing audits

def reconcile_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, unlisted, miscounted and twice-loaded files against the manifest."""
    return audit.reconcile_landing_files(tables.landed(spark, data_dir),
                                         tables.manifest(spark, data_dir))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions landed more than once: landings, versions and changed columns."""
    return audit.redelivery_report(tables.landed(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: lines, unparsed lines, late lines and the largest lag."""
    return audit.late_arrival_report(tables.landed(spark, data_dir))


def price_repair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: sentinel prices repaired and mean listed vs repaired prices."""
    return audit.price_repair_summary(clean_with_repair_flag(tables.landed(spark, data_dir)))


def label_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order month: labels that only late-landing next orders turned positive."""
    raw = tables.landed(spark, data_dir)
    return audit.label_revisions(tables.timeline(spark, data_dir), audit.first_landing(raw))


# ---------------------------------------------------------------- repeat-rate reports

def repeat_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products ranked by repeat rate over orders with complete labels."""
    return reports.repeat_rate_by_product(_timeline_written(spark, data_dir))


def repeat_rate_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate by state > device > login type with subtotals and total."""
    return reports.repeat_rate_rollup(_timeline_written(spark, data_dir))


def label_rate_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rate per ISO week and whether the week's labels are complete."""
    return reports.label_rate_by_week(_timeline_written(spark, data_dir))


def repeat_label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat rates for 7 to 90 day horizons over orders whose horizon elapsed."""
    return reports.horizon_sweep(_timeline_written(spark, data_dir))


def customer_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers active in each month since their first-order month."""
    return reports.customer_cohort_activity(tables.clean(spark, data_dir))


def _timeline_written(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.timeline(spark, data_dir)


# ---------------------------------------------------------------- stored model scores

def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.scored_rows(tables.scores(spark, data_dir), tables.labelled(spark, data_dir))


def latest_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each transaction's current score per model with its label and split."""
    return _scored(spark, data_dir).select("transaction_id", "model", "model_version",
                                           "probability", "target", "split")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC-AUC of each model's current scores per split."""
    return ev.roc_auc(_scored(spark, data_dir), ["model", "split"])


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped log-loss of each model's current scores per split."""
    return ev.log_loss(_scored(spark, data_dir), ["model", "split"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram estimate of each model's ROC-AUC per split."""
    return ev.approx_roc_auc(_scored(spark, data_dir), ["model", "split"])


def select_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Champion by validation ROC-AUC; the forest wins ties."""
    return ev.select_champion(ev.roc_auc(_scored(spark, data_dir), ["model", "split"]))


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation orders with the label and both models' probabilities."""
    return ev.attach_predictions(_scored(spark, data_dir))


def error_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misclassified validation orders grouped by which model errs."""
    return ev.error_comparison(ev.attach_predictions(_scored(spark, data_dir)))


def champion_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether one model's validation ROC-AUC lead over the other exceeds chance."""
    return ev.champion_lead(materialize(ev.attach_predictions(_scored(spark, data_dir)), "predictions"))


def scores_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability each model last held for an order's customer when it was placed."""
    return ev.scores_in_force(tables.clean(spark, data_dir, written=True),
                              tables.scores(spark, data_dir))


def monitor_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ROC-AUC and log-loss per model on orders with complete labels."""
    lab = tables.labels(spark, data_dir)
    scored = reports.with_latest(ev.scored_rows(tables.scores(spark, data_dir), lab), of=lab)
    return ev.weekly_monitor(scored.filter(reports.complete_flag(60)))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted vs observed repeat rate in ten probability bins per model."""
    return ev.score_calibration(_scored(spark, data_dir))


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each model's scores have moved from those of its training period, by week."""
    lab = tables.labels(spark, data_dir)
    return ev.score_drift(ev.scored_rows(tables.scores(spark, data_dir), lab))


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile of the order data as one long table.

    ``(section, item, metric, value, text)``: shape, column types and
    non-null counts, nulls, repeats, exact distinct counts, the numeric
    summary, value frequencies, monthly counts and column dependencies.  The
    landed lines are read with column pruning by each profile; the clean
    table is written once and shared by the profiles.
    """
    raw = tables.landed(spark, data_dir)
    clean = tables.clean(spark, data_dir, written=True)
    current = prof.current_rows(raw)

    def rows(df, section, item, metric_values, text=None):
        cols = []
        for metric, value in metric_values:
            cols.append(F.struct(F.lit(metric).alias("metric"),
                                 F.col(value).cast("double").alias("value")))
        exploded = df.select(F.lit(section).alias("section"),
                             (F.col(item).cast("string") if item else F.lit(None).cast("string"))
                             .alias("item"),
                             (F.col(text).cast("string") if text else F.lit(None).cast("string"))
                             .alias("text"),
                             F.explode(F.array(*cols)).alias("m"))
        return exploded.select("section", "item", "m.metric", "m.value", "text")

    parts = [
        rows(prof.table_shape({"raw": raw, "clean": clean}), "shape", "table_name",
             [("rows", "rows"), ("columns", "columns")]),
        rows(prof.column_info(raw), "column_info", "column_name",
             [("position", "position"), ("non_null", "non_null")], text="data_type"),
        rows(prof.null_counts(raw), "null_counts", "column_name", [("nulls", "nulls")]),
        rows(prof.duplicate_count(raw, BUSINESS_COLUMNS), "duplicates", None,
             [("rows", "rows"), ("exact_repeats", "exact_repeats"),
              ("business_repeats", "business_repeats")]),
        rows(prof.distinct_counts(clean), "distinct_counts", "column_name",
             [("distinct_values", "distinct_values")]),
        rows(prof.numeric_summary(clean, _DESCRIBED, ["datetime"]), "describe", "column_name",
             [(m, m) for m in ("count", "mean", "std", "min", "q1", "median", "q3", "max")]),
        rows(prof.value_counts(current, _PROFILED).withColumn(
            "item", F.concat_ws("=", "column_name", "value")), "value_counts", "item",
             [("count", "count"), ("share", "share"), ("rank", "rank")]),
        rows(prof.monthly_counts(clean).withColumn(
            "item", F.format_string("%04d-%02d", "year", "month")), "monthly_counts", "item",
             [("transaction_count", "transaction_count"), ("position", "position")],
             text="month_name"),
        rows(prof.dependency_check(current, _DEPENDENCIES).withColumn(
            "item", F.concat_ws("->", "determinant", "dependent")), "dependencies", "item",
             [("groups", "groups"), ("violating_groups", "violating_groups")], text="holds"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every customer, for segmenting buyers."""
    return reports.customer_rfm(tables.clean(spark, data_dir, written=True))
