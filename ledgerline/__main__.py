"""Run one job from the command line, e.g. from a scheduler or ``spark-submit``.

    python -m ledgerline full_refresh /data/feeds
    python -m ledgerline top_customers /data/feeds --out /data/reports/top_customers
    python -m ledgerline monthly_bill /data/feeds --set credit_card_no=4210653310061055 month=3 year=2022

``--set`` gives the job's own parameters. ``--format json`` reads the feeds from JSON Lines.
``--published DATABASE`` lets requests and reports read the tables published there, not the feeds.
Without ``--out`` the first rows are printed; with it the whole result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import SparkSession

from ledgerline import jobs
from ledgerline.plans import building_blocks
from ledgerline.streaming import jobs as stream_jobs


#: Tables that jobs build on when run from the command line, unless ``--set stored=`` names another.
STORED = {
    "branch_snapshot": "branch_snapshot",
    "branch_snapshot_history": "branch_snapshot_history",
    "customer_snapshot": "customer_snapshot",
    "customer_zip_update": "customer_snapshot",
    "customer_zip_batch_update": "customer_snapshot",
    "transaction_incremental_load": "transactions",
}


def available_jobs() -> dict:
    found = {}
    for module in (jobs, stream_jobs, building_blocks):
        for name in dir(module):
            fn = getattr(module, name)
            if not name.startswith("_") and callable(fn) and getattr(fn, "__module__", "") == module.__name__:
                found.setdefault(name, fn)
    return found


def parameters(job: Callable, settings: list[str]) -> dict[str, object]:
    """``name=value`` settings as arguments of ``job``, with the types of its defaults."""
    allowed = {k: p for k, p in inspect.signature(job).parameters.items() if p.default is not inspect.Parameter.empty}
    found = {}
    for setting in settings:
        name, equals, value = setting.partition("=")
        if not equals or name not in allowed:
            raise ValueError(f"not a parameter of {job.__name__}: {setting!r}; it has {', '.join(allowed) or 'none'}")
        found[name] = int(value) if isinstance(allowed[name].default, int) else value
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="ledgerline", description="Run one ledgerline job.")
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="job name, e.g. full_refresh")
    parser.add_argument("data_dir", help="folder holding <feed>.parquet for each raw feed")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--set", nargs="+", default=[], metavar="NAME=VALUE", help="parameters of the job")
    parser.add_argument("--format", choices=("parquet", "json"), default="parquet", help="format of the feeds")
    parser.add_argument("--published", metavar="DATABASE", help="catalog database whose tables requests and reports read")
    args = parser.parse_args(argv)
    given = {"stored": STORED[args.job]} if args.job in STORED else {}
    given |= parameters(registry[args.job], args.set)
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    spark.conf.set("ledgerline.feed.format", args.format)
    if args.published:
        spark.conf.set("ledgerline.published.database", args.published)
    result = registry[args.job](spark, args.data_dir, **given)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
