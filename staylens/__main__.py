"""Run one job over a data folder from the command line.

    python -m staylens popularity.top_city_per_month /data/rentals [--out /data/reports/top_city]

The job is ``run_<name>`` in ``staylens.plans.<module>`` (or
``staylens.streaming.<module>`` for ``jobs`` and ``windows``).  Without ``--out`` the
first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from staylens.session import get_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="staylens")
    parser.add_argument("job", help="module.name, for example popularity.top_city_per_month")
    parser.add_argument("data", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)
    module_name, job = args.job.split(".", 1)
    package = "staylens.streaming" if module_name in ("jobs", "windows") else "staylens.plans"
    run = getattr(importlib.import_module(f"{package}.{module_name}"), f"run_{job}")
    spark = get_session()
    result = run(spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
