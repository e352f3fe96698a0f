"""Command line: run cube jobs and reports with ``spark-submit`` or ``python -m cubewright``.

    python -m cubewright run-spec --tables /data --spec-id 4
    python -m cubewright run-spec --tables /data --spec-id 3 --condition '{"state": "QX"}'
    python -m cubewright all-specs --tables /data
    python -m cubewright spec-file cube.xml --source /data/orders --format json --out /out/cells --out-format parquet
    python -m cubewright job cube_lattice --tables /data --out /out/cube_lattice
    python -m cubewright list

``--tables`` is a folder of Parquet tables; outputs of the store-writing jobs
go under ``spark.checkpoint.dir``.  ``job`` writes the named job's result as
Parquet to ``--out`` (which must not exist yet).
"""

from __future__ import annotations

import argparse
import json
import sys

from cubewright.plans import (cuboid_jobs, document_jobs, estimates, lattice_jobs, operator_queries, sales_reports,
                              spec_jobs, store_jobs, text_jobs)

MODULES = [cuboid_jobs, document_jobs, estimates, lattice_jobs, operator_queries, sales_reports, spec_jobs, store_jobs,
           text_jobs]


def available_jobs() -> dict:
    """Every public job callable as ``name(spark, root)`` in the plans modules."""
    jobs = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "root")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cubewright", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run-spec", help="materialize one stored cube spec into the cell store")
    run.add_argument("--tables", required=True)
    run.add_argument("--spec-id", type=int, required=True)
    run.add_argument("--condition", help="JSON query or Spark SQL condition overriding the stored one")
    run.add_argument("--run-id", type=int, help="reuse to restart a stopped run")
    every = sub.add_parser("all-specs", help="materialize every valid cube spec")
    every.add_argument("--tables", required=True)
    every.add_argument("--run-id", type=int)
    file = sub.add_parser("spec-file", help="append the cuboid of an XML spec file over any source")
    file.add_argument("spec")
    file.add_argument("--source", required=True)
    file.add_argument("--format", default="parquet")
    file.add_argument("--condition", help="JSON condition, read as a document store reads it")
    file.add_argument("--key", help="column whose repeated values are copies of one record")
    file.add_argument("--out", required=True)
    file.add_argument("--out-format", default="parquet")
    job = sub.add_parser("job", help="run a named job and write its result as Parquet")
    job.add_argument("name")
    job.add_argument("--tables", required=True)
    job.add_argument("--out", required=True)
    sub.add_parser("list", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(available_jobs())))
        return 0

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cubewright {args.command}").getOrCreate()
    if args.command == "run-spec":
        condition = args.condition
        if condition and condition.strip().startswith("{"):
            condition = json.loads(condition)
        cells = cuboid_jobs.run_cube_spec(spark, args.tables, args.spec_id, condition, args.run_id)
        print(f"stored {cells.count()} cells of spec {args.spec_id}")
    elif args.command == "spec-file":
        cells = spec_jobs.run_spec_file(spark, args.spec, args.source, args.out, args.format, args.condition,
                                        args.out_format, args.key)
        print(f"appended {cells.count()} cells to {args.out}")
    elif args.command == "all-specs":
        cells = cuboid_jobs.materialize_all_specs(spark, args.tables, args.run_id)
        print(f"stored {cells.count()} cells")
    else:
        jobs = available_jobs()
        if args.name not in jobs:
            parser.error(f"unknown job {args.name!r}; see 'cubewright list'")
        jobs[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
        print(f"wrote {args.name} to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
