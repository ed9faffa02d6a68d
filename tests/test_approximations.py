"""Cheap estimates stay within their stated error of the exact answers."""

from __future__ import annotations

from rebuy.plans import queries as Q


def test_approx_distinct_counts(spark, odd_dir):
    exact = dict(Q.distinct_counts(spark, odd_dir).collect())
    approx = dict(Q.approx_distinct_counts(spark, odd_dir).collect())
    assert set(exact) == set(approx)
    for col, n in exact.items():
        if n < 100:
            assert approx[col] == n, col
        else:
            assert abs(approx[col] - n) <= 0.05 * n, col


def test_approx_quartiles_rank_error(spark, odd_dir):
    from rebuy.operators.timeline import customer_timeline
    from rebuy.plans import tables
    tl = customer_timeline(tables.clean(spark, odd_dir)).select(
        "amount_us", "individual_price_us", "quantity", "days_since_last_order").toPandas()
    for r in Q.approx_quartiles(spark, odd_dir).collect():
        values = tl[r["column_name"]].dropna().sort_values().to_numpy()
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo = (values < est).sum()
            hi = (values <= est).sum()
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r["column_name"], q)


def test_approx_roc_auc(spark, odd_dir):
    exact = {(r["model"], r["split"]): r["roc_auc"] for r in Q.roc_auc(spark, odd_dir).collect()}
    for r in Q.approx_roc_auc(spark, odd_dir).collect():
        e = exact[(r["model"], r["split"])]
        if e is None:
            assert r["roc_auc_estimate"] is None
        else:
            assert abs(r["roc_auc_estimate"] - e) <= 0.005


def test_close_scores_do_not_blur_the_roc_auc_estimate(spark):
    """Made-up scores that differ only far behind the point, among others that do not."""
    from rebuy.operators.evaluation import approx_roc_auc, roc_auc
    rows = [("close", 0.50001 + i / 1e8, int(i % 3 > 0 and i > 20)) for i in range(200)]
    rows += [("spread", (i * 37 % 1000) / 1000, int(i % 4 == 0)) for i in range(1000)]
    rows += [("pair", 0.50004, 1), ("pair", 0.50001, 0), ("single", 0.5, 1)]
    scored = spark.createDataFrame(rows, "model string, probability double, target int")
    exact = {r["model"]: r["roc_auc"] for r in roc_auc(scored, ["model"]).collect()}
    found = {r["model"]: r["roc_auc_estimate"] for r in approx_roc_auc(scored, ["model"]).collect()}
    assert found["pair"] == 1.0 and found["single"] is None
    assert all(abs(found[m] - exact[m]) <= 0.005 for m in ("close", "spread", "pair"))
