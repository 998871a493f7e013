"""Command line for the whole batch run:

    python -m txlens --input s3://bucket/exports/ --format parquet \\
        --split-root s3://bucket/out/split --metrics-root s3://bucket/out/analytics

or, on a cluster, ``spark-submit --py-files txlens.zip txlens/__main__.py``
with the same arguments.

Prints one JSON summary: counts, written datasets, spikes and reconciliation.
"""

from __future__ import annotations

import argparse
import json
import logging

from pyspark.sql import SparkSession

from txlens.plans.jobs import run_batch


def main(argv: list[str] | None = None) -> dict:
    parser = argparse.ArgumentParser(prog="txlens", description="Validate and analyse a transaction export.")
    parser.add_argument("--input", required=True, nargs="+", help="input files or folders")
    parser.add_argument("--format", required=True, choices=["csv", "parquet"])
    split = parser.add_mutually_exclusive_group(required=True)
    split.add_argument("--split-root", help="where curated and rejected rows are written")
    split.add_argument("--split-paths", nargs=2, metavar=("CURATED", "REJECTED"), help="a path for each of the two")
    parser.add_argument("--metrics-root", default=None, help="where the metric tables are written; unset: not written")
    parser.add_argument("--top-k", type=int, default=10)
    parser.add_argument("--bucket-minutes", type=int, default=60)
    parser.add_argument("--spike-threshold", type=float, default=0.85)
    parser.add_argument("--spike-multiplier", type=float, default=2.5)
    parser.add_argument("--spike-percentile", type=float, default=95)
    parser.add_argument("--partitions", type=int, default=None, help="rebalance the input over this many partitions")
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(levelname)s %(message)s")
    spark = SparkSession.builder.appName("txlens").getOrCreate()
    run = run_batch(
        spark,
        args.input,
        args.format,
        args.split_root or tuple(args.split_paths),
        args.metrics_root,
        k=args.top_k,
        minutes=args.bucket_minutes,
        spike_threshold=args.spike_threshold,
        spike_multiplier=args.spike_multiplier,
        spike_percentile=args.spike_percentile,
        partitions=args.partitions,
    )
    summary = {
        "accounting": run.split.accounting,
        "null_counts": run.split.null_counts,
        "type_check": [{"column": c, "expected": e, "actual": a, "matches": m} for c, e, a, m in run.type_check],
        "written": {r["dataset"]: r["rows"] for r in run.written.collect()},
        "spikes": {d: [r["region"] for r in rows] for d, rows in run.spikes.items()},
        "reconciliation": [r.asDict() for r in run.reconciliation],
        "total_amount": run.split.valid_amount,
        "status_shares": run.status_shares,
        "sample": run.sample,
    }
    print(json.dumps(summary, default=str))
    return summary


if __name__ == "__main__":
    main()
