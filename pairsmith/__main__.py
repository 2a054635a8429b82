"""Command line for spark-submit: run a spec, validate specs, or resume.

    python -m pairsmith run --tables T --run-id R --output-root O
    python -m pairsmith validate --tables T
    spark-submit --py-files pairsmith.zip pairsmith/__main__.py run ...

``run`` takes the spec with ``run_id`` from the ``run_specs`` table in the
tables folder, checks it, runs it and prints its stage counts as JSON.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pairsmith")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="run one spec from the run_specs table")
    run.add_argument("--tables", required=True, help="folder with the run_specs, prompt_templates and source tables")
    run.add_argument("--run-id", type=int, required=True)
    run.add_argument("--output-root", required=True, help="folder that relative output_dir values resolve against")
    run.add_argument("--partitions", type=int, default=None, help="inference tasks (default: all task slots)")
    run.add_argument("--dry-run", action="store_true", help="replace the model with the digest stand-in")
    check = sub.add_parser("validate", help="list every spec's faults")
    check.add_argument("--tables", required=True)
    args = parser.parse_args(argv)

    from pairsmith.plans import run_jobs, runs

    spark = SparkSession.builder.appName("pairsmith").getOrCreate()
    if args.command == "validate":
        for row in run_jobs.validate_run_specs(spark, args.tables).orderBy("run_id").collect():
            print(json.dumps({"run_id": row.run_id, "errors": list(row.errors)}))
        return 0
    spec = run_jobs.load_specs(spark, args.tables).get(args.run_id)
    if spec is None:
        print(f"no run spec with run_id {args.run_id}", file=sys.stderr)
        return 2
    _, counts = runs.run(spark, spec, args.tables, args.output_root, dry_run=args.dry_run,
                         partitions=args.partitions)
    print(json.dumps({"run_id": args.run_id, **{k: int(v) for k, v in counts.items()}}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
