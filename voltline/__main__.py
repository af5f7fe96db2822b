"""Run one job over a folder of tables: ``python -m voltline JOB TABLES_DIR [--output FOLDER]``.

Without ``--output`` the job's row count is printed; with it the rows are
written there as Parquet. Side outputs (topics, logs, quarantine) go under
``spark.checkpoint.dir`` as for any call of the job.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from voltline.plans import allowlist, average_topic, averages, fleet, publishing, readings, validation

MODULES = (readings, averages, allowlist, validation, average_topic, publishing, fleet)


def jobs() -> dict:
    """Every job function ``(spark, tables_dir)`` of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            code = getattr(fn, "__code__", None)
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and code is not None and code.co_varnames[:2] == ("spark", "tables_dir")
                    and code.co_argcount - len(fn.__defaults__ or ()) == 2):
                found[name] = fn
    return found


def main() -> None:
    known = jobs()
    parser = argparse.ArgumentParser(prog="python -m voltline", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("tables_dir")
    parser.add_argument("--output", help="folder to write the job's rows to (Parquet)")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"voltline-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
