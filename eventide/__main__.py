"""Run one query or job: ``python -m eventide NAME DATA_DIR [--out PATH] [--side PATH]``.

The result is written as Parquet to ``--out`` (a new folder) or, without it,
its first rows are shown. ``--side`` is the folder for side outputs
(quarantines, rejects, late rows) or, for streaming jobs, the run folder
holding checkpoints and state, so a rerun resumes where the last one stopped.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from eventide.plans.catalog import jobs
from eventide.session import apply_recommended


def main(argv: list[str] | None = None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="eventide")
    parser.add_argument("name", choices=sorted(catalog))
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--side")
    parser.add_argument("--large-inputs", action="store_true")
    args = parser.parse_args(argv)

    spark = apply_recommended(SparkSession.builder.appName(f"eventide-{args.name}"), args.large_inputs).getOrCreate()
    fn = catalog[args.name]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.side:
        for key in ("output_dir", "run_dir"):
            if key in params:
                kwargs[key] = args.side
    result = fn(spark, args.data_dir, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
