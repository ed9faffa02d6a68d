"""Evaluation of stored model probabilities against the repeat label.

ROC-AUC is computed exactly from the rank-sum form, without sorting rows:
probabilities are reduced to ``(group, score) -> (positives, negatives)``
counts with partial aggregation, and the negatives ranked below each score
come from two levels of running sums -- within a score bucket (a window per
``(group, bucket)``) and over buckets (a window over at most ``n_buckets``
bucket totals per group).  No task ever holds all scores of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.calendar import week_start
from rebuy.operators.state_in_force import with_state_in_force

LOG_LOSS_EPS = 1e-15
SCORE_BUCKETS = 1024


def current_scores(scores: DataFrame) -> DataFrame:
    """Each (transaction, model)'s latest score, then dropping null probabilities.

    Scores are dealt out by transaction first: the model version is a text, so Spark would
    sort them in the map tasks too, and a join on the transaction needs no other shuffle.
    """
    latest = scores.repartition("transaction_id").groupBy("transaction_id", "model").agg(
        F.max_by(F.struct("model_version", "probability"),
                 F.struct("scored_at", "score_id")).alias("_s"))
    return latest.select("transaction_id", "model", "_s.model_version", "_s.probability").filter(
        F.col("probability").isNotNull())


def scored_rows(scores: DataFrame, labelled: DataFrame) -> DataFrame:
    """Current scores of clean transactions with their target, split and instant."""
    lab = labelled.select("transaction_id", "target", "split", "datetime", "_u")
    return current_scores(scores).join(lab, "transaction_id", "inner")


def roc_auc(scored: DataFrame, groups: list[str], score: str = "probability",
            label: str = "target", n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Exact ROC-AUC per group (ties count half); null unless both classes occur.

    Returns ``groups + [n, positives, roc_auc]``.  Scores are bucketed by
    ``floor(score * n_buckets)`` on [0, 1]; any score outside is clamped to
    the end buckets, which keeps the order.
    """
    s = F.col(score).cast("double")
    per_score = scored.groupBy(*groups, s.alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
    bucket = F.least(F.greatest(F.floor(F.col("_s") * n_buckets), F.lit(-1)),
                     F.lit(n_buckets)).cast("int")
    per_score = per_score.withColumn("_bk", bucket)
    w_in = (Window.partitionBy(*groups, "_bk").orderBy("_s")
            .rowsBetween(Window.unboundedPreceding, -1))
    per_score = per_score.withColumn("_neg_below_in", F.coalesce(F.sum("_n").over(w_in), F.lit(0)))
    buckets = per_score.groupBy(*groups, "_bk").agg(F.sum("_n").alias("_bn"))
    w_b = Window.partitionBy(*groups).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(*groups, "_bk", F.coalesce(F.sum("_bn").over(w_b), F.lit(0))
                             .alias("_neg_below_b"))
    ranked = per_score.join(buckets, [*groups, "_bk"])
    contrib = F.col("_p") * (F.col("_neg_below_in") + F.col("_neg_below_b") + F.col("_n") / 2.0)
    agg = ranked.groupBy(*groups).agg(
        F.sum(F.col("_p") + F.col("_n")).alias("n"), F.sum("_p").alias("positives"),
        F.sum("_n").alias("_neg"), F.sum(contrib).alias("_num"))
    auc = F.when((F.col("positives") > 0) & (F.col("_neg") > 0),
                 F.col("_num") / (F.col("positives") * F.col("_neg")))
    return agg.select(*groups, F.col("n").cast("bigint"), F.col("positives").cast("bigint"),
                      auc.alias("roc_auc"))


def approx_roc_auc(scored: DataFrame, groups: list[str], score: str = "probability",
                   label: str = "target", n_bins: int = 4096, max_error: float = 0.004) -> DataFrame:
    """ROC-AUC per group from binned scores, off by at most ``max_error``.

    Scores of one bin count as equal, which is wrong by at most half of the bin's
    share of positive-negative pairs.  Bins whose share exceeds an even part of the
    allowed error keep their exact scores; with well-spread scores there are none.
    """
    s = F.col(score).cast("double")
    b = F.least(F.greatest(F.floor(s * n_bins), F.lit(0)), F.lit(n_bins - 1)).cast("int")
    binned = scored.select(*groups, F.col(label), s.alias("_s"), b.alias("_bin"))
    whole = Window.partitionBy(*groups)
    p, n = F.col("_p").cast("double"), F.col("_n").cast("double")
    crowded = (binned.groupBy(*groups, "_bin").agg(
        F.count_if(F.col(label) == 1).alias("_p"), F.count_if(F.col(label) == 0).alias("_n"))
        .withColumn("_pairs", F.sum(p).over(whole) * F.sum(n).over(whole))
        .select(*groups, "_bin", (p * n > 2 * max_error / n_bins * F.col("_pairs")).alias("_crowded")))
    coarse = F.when(F.col("_crowded"), F.col("_s")).otherwise(F.col("_bin") / n_bins)
    estimate = roc_auc(binned.join(crowded, [*groups, "_bin"]).withColumn("_s", coarse),
                       groups, score="_s", label=label)
    return estimate.select(*groups, "n", F.col("roc_auc").alias("roc_auc_estimate"))


def clipped_log_loss(label: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """Per-row binary cross-entropy with probabilities clipped to [eps, 1 - eps]."""
    q = F.least(F.greatest(p.cast("double"), F.lit(eps)), F.lit(1.0 - eps))
    return -(label * F.log(q) + (F.lit(1) - label) * F.log(F.lit(1.0) - q))


def log_loss(scored: DataFrame, groups: list[str], score: str = "probability",
             label: str = "target") -> DataFrame:
    """``groups + [n, log_loss]``."""
    return scored.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(clipped_log_loss(F.col(label), F.col(score))).alias("log_loss"))


def select_champion(auc: DataFrame, split: str = "val") -> DataFrame:
    """``(champion, rf_auc, bt_auc)``: boosted trees only when strictly better."""
    val = auc.filter(F.col("split") == split)
    one = val.groupBy().agg(
        F.max(F.when(F.col("model") == "random_forest", F.col("roc_auc"))).alias("rf_auc"),
        F.max(F.when(F.col("model") == "boosted_trees", F.col("roc_auc"))).alias("bt_auc"))
    champ = (F.when(F.col("rf_auc").isNull() | F.col("bt_auc").isNull(), F.lit(None).cast("string"))
             .when(F.col("bt_auc") > F.col("rf_auc"), F.lit("boosted_trees"))
             .otherwise(F.lit("random_forest")))
    return one.select(champ.alias("champion"), "rf_auc", "bt_auc")


def attach_predictions(scored: DataFrame, split: str = "val") -> DataFrame:
    """Validation orders with both models' current probabilities side by side."""
    rows = scored.filter(F.col("split") == split)
    return rows.groupBy("transaction_id").agg(
        F.first("target").alias("y_true"),
        F.max(F.when(F.col("model") == "random_forest", F.col("probability"))).alias("y_pred_rf"),
        F.max(F.when(F.col("model") == "boosted_trees", F.col("probability"))).alias("y_pred_xgb"))


def error_comparison(side_by_side: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Misclassified rows by which model errs, with mean probabilities."""
    both = side_by_side.filter(F.col("y_pred_rf").isNotNull() & F.col("y_pred_xgb").isNotNull())
    rf_wrong = (F.col("y_pred_rf") >= threshold).cast("int") != F.col("y_true")
    bt_wrong = (F.col("y_pred_xgb") >= threshold).cast("int") != F.col("y_true")
    wrong_by = (F.when(rf_wrong & bt_wrong, F.lit("both")).when(rf_wrong, F.lit("rf_only"))
                .when(bt_wrong, F.lit("bt_only")))
    return (both.withColumn("wrong_by", wrong_by).filter(F.col("wrong_by").isNotNull())
            .groupBy("y_true", "wrong_by").agg(
                F.count(F.lit(1)).alias("rows"), F.avg("y_pred_rf").alias("avg_rf"),
                F.avg("y_pred_xgb").alias("avg_bt")))


def probability_bin(n_bins: int) -> Column:
    """Number of the bin, of ``n_bins`` equal ones, that holds the probability."""
    return F.least(F.floor(F.col("probability") * n_bins), F.lit(n_bins - 1)).cast("int")


def score_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Mean predicted probability and observed rate in ``n_bins`` bins per model."""
    return scored.groupBy("model", probability_bin(n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("probability").alias("mean_probability"),
        F.avg("target").alias("observed_rate"))


def weekly_monitor(scored: DataFrame) -> DataFrame:
    """Weekly ROC-AUC and log-loss per model (callers pass complete rows only)."""
    rows = scored.withColumn("week_start", week_start("datetime"))
    auc = roc_auc(rows, ["model", "week_start"])
    ll = log_loss(rows, ["model", "week_start"]).drop("n")
    return auc.join(ll, ["model", "week_start"]).select(
        "model", "week_start", "n", "positives", "roc_auc", "log_loss")


def score_drift(scored: DataFrame, n_bins: int = 10, least_share: float = 0.0001) -> DataFrame:
    """Population stability index of each model's later weeks against its training scores.

    Shares of the bins below ``least_share`` count as ``least_share``.  The index is
    null for a model without training scores; probabilities outside [0, 1] and null
    ones are left out.
    """
    training = F.col("split").eqNullSafe("train")
    in_bins = F.array(*[F.count_if(F.col("bin") == i) for i in range(n_bins)])
    # One row per model and week; the training scores are the row without a week.
    periods = (scored.filter(F.col("probability").between(0, 1))
               .select("model", F.when(~training, week_start("datetime")).alias("week_start"),
                       probability_bin(n_bins).alias("bin"))
               .groupBy("model", "week_start")
               .agg(F.count(F.lit(1)).alias("n"), in_bins.alias("bins")))
    expected = F.max(F.when(F.col("week_start").isNull(), F.struct("n", "bins"))).over(
        Window.partitionBy("model"))

    def term(now: Column, before: Column) -> Column:
        a = F.greatest(now / F.col("n"), F.lit(least_share))
        e = F.greatest(before / F.col("expected.n"), F.lit(least_share))
        return (a - e) * F.log(a / e)

    psi = F.aggregate(F.zip_with("bins", "expected.bins", term), F.lit(0.0), lambda x, y: x + y)
    return (periods.withColumn("expected", expected).filter(F.col("week_start").isNotNull())
            .select("model", "week_start", "n",
                    F.coalesce("expected.n", F.lit(0)).cast("bigint").alias("train_n"),
                    psi.alias("psi")))


def scores_in_force(orders: DataFrame, scores: DataFrame) -> DataFrame:
    """Each order with the probability each model last held for its customer.

    ``orders`` has ``transaction_id, customer_id, datetime``.  Scores of any of the
    customer's orders count from the moment they were written; null probabilities and
    scores of unknown orders are left out.
    """
    held = (scores.filter("probability IS NOT NULL")
            .join(orders.select("transaction_id", "customer_id"), "transaction_id"))
    state = F.struct("scored_at", "score_id", "probability")
    models = {"rf": "random_forest", "bt": "boosted_trees"}
    events = held.select("customer_id", F.col("scored_at").alias("datetime"), *[
        F.when(F.col("model") == model, state).alias(short) for short, model in models.items()])
    found = with_state_in_force(orders.select("transaction_id", "customer_id", "datetime"), events,
                                list(models), key="customer_id", at="datetime")
    return found.select("transaction_id", "customer_id", "datetime", *[
        F.col(f"{short}.{field}").alias(f"{short}_{field}")
        for short in models for field in ("probability", "scored_at")])


def _wins(rows: DataFrame, score: str, n_buckets: int = SCORE_BUCKETS) -> DataFrame:
    """``score, y_true, wins``: twice the rows of the other class that a row beats, ties
    counting half.  A positive beats lower scores, a negative higher ones.
    """
    positive, negative = F.col("y_true") == 1, F.col("y_true") == 0
    counts = (rows.groupBy(score)
              .agg(F.count_if(positive).alias("p"), F.count_if(negative).alias("n"))
              .withColumn("bucket", F.floor(F.col(score) * n_buckets)))
    inside = Window.partitionBy("bucket").orderBy(score)
    # At most one row for each bucket.
    over = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    lower = counts.groupBy("bucket").agg(F.sum("p").alias("p"), F.sum("n").alias("n")).select(
        "bucket", *[F.coalesce(F.sum(c).over(over), F.lit(0)).alias(f"{c}_lower") for c in "pn"])
    upto = {c: F.col(f"{c}_lower") + F.col(f"{c}_inside") for c in "pn"}  # its own score included
    positives = rows.agg(F.count_if(positive)).scalar()
    ranked = counts.select("*", *[F.sum(c).over(inside).alias(f"{c}_inside") for c in "pn"]).join(
        lower, "bucket")
    wins = F.array(F.struct(F.lit(1).alias("y_true"), (2 * upto["n"] - F.col("n")).alias("wins")),
                   F.struct(F.lit(0).alias("y_true"),
                            (2 * (positives - upto["p"]) + F.col("p")).alias("wins")))
    return ranked.select(score, F.inline(wins))


def champion_lead(side_by_side: DataFrame) -> DataFrame:
    """One row: the boosted trees' ROC-AUC lead over the forest and its standard error.

    The two models score the same orders, so their areas are not independent.  An
    order's placement is the share of the other class it is ranked right against; the
    spread of the placements' differences gives the error of the lead.
    """
    rows = side_by_side.filter(F.col("y_pred_rf").between(0, 1) & F.col("y_pred_xgb").between(0, 1))
    for score, name in (("y_pred_rf", "rf"), ("y_pred_xgb", "bt")):
        rows = rows.join(_wins(rows.select("y_true", score), score)
                         .withColumnRenamed("wins", name), [score, "y_true"])
    ahead = (F.col("bt") - F.col("rf")).cast("double")
    one = F.col("y_true") == 1
    sums = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(one).alias("positives"),
        F.count_if(~one).alias("negatives"),
        *[F.avg(F.when(one, F.col(c))).alias(c) for c in ("rf", "bt")],
        F.var_samp(F.when(one, ahead)).alias("spread_p"),
        F.var_samp(F.when(~one, ahead)).alias("spread_n"))
    p, n = F.col("positives"), F.col("negatives")
    auc = {c: F.when((p > 0) & (n > 0), F.col(c) / (2 * n)) for c in ("rf", "bt")}
    error = F.when((p > 1) & (n > 1), F.sqrt(F.col("spread_p") / p / (4.0 * n * n)
                                             + F.col("spread_n") / n / (4.0 * p * p)))
    return sums.select("rows", "positives", auc["rf"].alias("rf_auc"), auc["bt"].alias("bt_auc"),
                       (auc["bt"] - auc["rf"]).alias("lead"), error.alias("standard_error")
                       ).withColumn("z", F.when(F.col("standard_error") > 0,
                                                F.col("lead") / F.col("standard_error")))
