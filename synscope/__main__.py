"""Command line: run one job of ``synscope.plans``.

    python -m synscope flow_reports.port_fanout /data/tables --output /data/out/fanout
    python -m synscope json_jobs.refresh_hourly_traffic_from_files /inbox/a.json /inbox/b.json --set table_dir=/data/hourly
    python -m synscope stream_jobs.check_topic_delivery --set brokers=host:9092 --set topics=flows --set run=/data/delivery

The job name is ``<plans module>.<function>``. Most jobs take a folder of
tables, some take files, and what else a function takes is named by ``--set``.
With ``--output`` the result is written as Parquet; otherwise ``--show`` rows
are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import SparkSession

from synscope.session import apply_recommended_conf


def resolve(job: str):
    module, _, func = job.rpartition(".")
    if not module or not func:
        raise SystemExit(f"expected <module>.<function>, got {job!r}")
    return getattr(importlib.import_module(f"synscope.plans.{module}"), func)


def arguments(function, inputs: list[str], settings: list[str]) -> dict:
    """What to call ``function`` with besides the session."""
    named = dict(setting.split("=", 1) for setting in settings)
    if "paths" in inspect.signature(function).parameters:
        return {"paths": inputs} | named
    if len(inputs) > 1:
        raise SystemExit("this job takes one folder of tables")
    return ({"data_dir": inputs[0]} if inputs else {}) | named


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m synscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="plans module and function, e.g. flow_reports.port_fanout")
    parser.add_argument("inputs", nargs="*", help="folder holding <table>.parquet inputs, or files")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="another argument of the job")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    named = arguments(job, args.inputs, args.set)
    spark = SparkSession.builder.appName(f"synscope {args.job}").getOrCreate()
    apply_recommended_conf(spark)
    result = job(spark, **named)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
