"""Command line: ``python -m rebuy.plans.cli <command> --data DIR --out DIR``.

Commands:

* ``ingest``     -- clean table and quarantine; with ``--csv`` from the shop's CSV exports.
* ``snapshot``   -- clean table as of a moment (``--as-of``).
* ``reconcile``  -- landed files against the manifest.
* ``features``   -- model datasets, gate report, encodings and profiles.
* ``train``      -- tune both models, select, refit, test, save the champion.
* ``score``      -- append the champion's probabilities to a scores table.
* ``monitor``    -- append weekly ROC-AUC and log-loss per model.
* ``query NAME`` -- run a named query and write its result.

Spans of the split (``--holdout-months``, ``--val-days``, ``--test-days``)
and the label horizon (``--horizon-days``) are parameters.
"""

from __future__ import annotations

import argparse
import logging

from rebuy.plans import incremental, jobs, model_audits, modeling, queries
from rebuy.session import build_session, path_join


def _query_functions() -> dict:
    out = {}
    for module in (queries, incremental, modeling, model_audits):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="rebuy", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("command", choices=["ingest", "snapshot", "reconcile", "features", "train",
                                            "score", "monitor", "query"])
    parser.add_argument("name", nargs="?", help="query name for the query command")
    parser.add_argument("--data", help="folder with the landed tables")
    parser.add_argument("--csv", help="file or folder of CSV exports to ingest instead of --data")
    parser.add_argument("--out", required=True, help="output folder")
    parser.add_argument("--master", default=None)
    parser.add_argument("--as-of", default="2024-06-30 23:59:59")
    parser.add_argument("--horizon-days", type=int, default=60)
    parser.add_argument("--holdout-months", type=int, default=2)
    parser.add_argument("--val-days", type=int, default=7)
    parser.add_argument("--test-days", type=int, default=7)
    parser.add_argument("--version", default="champion")
    args = parser.parse_args(argv)
    if not args.data and not (args.csv and args.command == "ingest"):
        parser.error("--data is required")
    logging.basicConfig(level=logging.INFO)
    spark = build_session("rebuy-" + args.command, master=args.master)
    spans = {"horizon_days": args.horizon_days, "holdout_months": args.holdout_months,
             "val_days": args.val_days, "test_days": args.test_days}
    if args.command == "ingest" and args.csv:
        jobs.ingest_exports_job(spark, args.csv, args.out)
    elif args.command == "ingest":
        jobs.ingest_job(spark, args.data, args.out)
    elif args.command == "snapshot":
        jobs.snapshot_job(spark, args.data, args.out, args.as_of)
    elif args.command == "reconcile":
        jobs.reconcile_job(spark, args.data, args.out)
    elif args.command == "features":
        jobs.features_job(spark, args.data, args.out, **spans).show(truncate=False)
    elif args.command == "train":
        jobs.train_job(spark, args.data, args.out, **spans).show(truncate=False)
    elif args.command == "score":
        jobs.score_job(spark, args.data, path_join(args.out, "model_scores"), args.version,
                       store=path_join(args.out, "models"))
    elif args.command == "monitor":
        jobs.monitor_job(spark, args.data, path_join(args.out, "model_monitoring"))
    else:
        fns = _query_functions()
        if args.name not in fns:
            parser.error(f"unknown query {args.name}; known: {', '.join(sorted(fns))}")
        fns[args.name](spark, args.data).write.mode("overwrite").parquet(path_join(args.out, args.name))
    spark.stop()


if __name__ == "__main__":
    main()
