"""Command-line runner: ``python -m tagscope <job> <tables_dir> <out_dir> [--units U ...] [--topic T] [-k N] ...``.

Runs one named job over the catalogue tables in ``tables_dir``, or an ingest job over the files there, and writes
its result to ``out_dir`` (a new folder).  Under ``spark-submit`` the session comes from the submit configuration.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from .plans import agenda, catalogue, choices, codes, cooccurrence, dashboard, drilldown, graph, history, ingest, planning, predict, quality, questions, similar, sketches, topics
from .session import RECOMMENDED_CONF

JOB_MODULES = (agenda, topics, codes, cooccurrence, graph, catalogue, quality, questions, sketches, predict, similar, dashboard, drilldown, planning, history, choices, ingest)
# What a job can be told besides its units, by the name of its parameter.
CHOICES = {
    "topic": (str, "topic to drill down to"),
    "gap": (int, "gap code to drill down to"),
    "sector": (int, "sector code to drill down to"),
    "cluster": (str, "cluster to show"),
    "phrase": (str, "phrase to search for"),
    "source": (str, "unit to measure distances from"),
    "k": (int, "how many results to keep"),
    "start": (int, "first rank to show, from 0"),
    "stop": (int, "rank to stop before"),
    "lo": (int, "first publication year"),
    "hi": (int, "last publication year"),
    "sheet": (str, "worksheet to ingest"),
}


def available_jobs() -> dict:
    """Every public job function of the plan modules that needs nothing but a folder, by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if needed in (["spark", "base_dir"], ["spark", "csv_dir"], ["spark", "folder"]):
                jobs[name] = fn
    return jobs


def parse(argv=None) -> tuple[argparse.Namespace, dict]:
    """The command line, and the choices on it as arguments of the job; a choice that the job doesn't offer is an error."""
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m tagscope", description="Run one tagscope job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables_dir", help="folder holding agenda.parquet, taxonomy.parquet, ..., or the files to ingest")
    parser.add_argument("out_dir", help="new folder for the result")
    parser.add_argument("--units", nargs="*", help="unit selection (omit for the job's default; no values for none)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    for name, (kind, text) in CHOICES.items():
        parser.add_argument(f"-{name}" if len(name) == 1 else f"--{name}", type=kind, help=text)
    args = parser.parse_args(argv)
    chosen = {name: getattr(args, name) for name in ("units", *CHOICES) if getattr(args, name) is not None}
    unknown = sorted(set(chosen) - set(inspect.signature(jobs[args.job]).parameters))
    if unknown:
        parser.error(f"{args.job} has no choice of {', '.join(unknown)}")
    return args, chosen


def main(argv=None) -> None:
    args, chosen = parse(argv)
    builder = SparkSession.builder.appName(f"tagscope-{args.job}").config("spark.ui.enabled", "false")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    result = available_jobs()[args.job](builder.getOrCreate(), args.tables_dir, **chosen)
    result.write.format(args.format).option("header", True).save(args.out_dir)
