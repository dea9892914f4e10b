"""Run one job from the command line.

    python -m tessera sales_summary /data/tables --out /data/out/summary
    python -m tessera top_words /data/tables --show 10

The job name is that of a ``run_<name>`` function in ``tessera.plans`` or
``tessera.streaming``. The result is written as Parquet with ``--out``,
otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import pkgutil
import sys
from collections.abc import Callable

import tessera.plans
import tessera.streaming
from tessera.session import build_session
from tessera.sources.files import format_rows, write_parquet


def find_job(name: str) -> Callable:
    """The ``run_<name>`` function of the plans and streaming modules."""
    for package in (tessera.plans, tessera.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            job = getattr(module, f"run_{name}", None)
            if callable(job):
                return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tessera", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, e.g. sales_summary")
    parser.add_argument("tables", help="folder holding the job's Parquet tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replaced)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; default: the cluster's")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master)
    result = job(spark, args.tables)
    if args.out:
        write_parquet(result, args.out)
    else:
        print(format_rows(result, args.show))
    return 0


if __name__ == "__main__":
    sys.exit(main())
