"""Run one named job from the command line.

    python -m martlet JOB TABLES_DIR [--out FOLDER] [--show N]
    spark-submit --py-files martlet.zip martlet/__main__.py JOB TABLES_DIR ...

``JOB`` is a function of ``martlet.jobs`` (for example ``daily_revenue``),
``TABLES_DIR`` the folder of delivered ``<table>.parquet`` files. The result is
written as parquet to ``--out`` (a new folder) or printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from martlet import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", "'DataFrame'")
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlet", description="Run a martlet job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables_dir")
    parser.add_argument("--out", help="write the result as parquet into this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"martlet-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
