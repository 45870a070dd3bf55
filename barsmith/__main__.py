"""Run one batch job over a folder of tables and write its result.

    python -m barsmith JOB DATA_DIR OUT_DIR [--show N]

JOB is a job name from ``barsmith.plans`` (for example ``vwap_bars_1s`` or
``symbol_day_summary``); the result is written to OUT_DIR as Parquet."""

import argparse
import importlib

from pyspark.sql import SparkSession

MODULES = ("bars", "ticks", "venues", "published", "feed", "streams", "replay")


def find_job(name: str):
    for m in MODULES:
        mod = importlib.import_module(f"barsmith.plans.{m}")
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def main(argv=None):
    p = argparse.ArgumentParser(prog="barsmith", description=__doc__.splitlines()[0])
    p.add_argument("job")
    p.add_argument("data_dir")
    p.add_argument("out_dir")
    p.add_argument("--show", type=int, default=0, help="print the first N rows")
    a = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"barsmith-{a.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    df = find_job(a.job)(spark, a.data_dir)
    df.write.mode("overwrite").parquet(a.out_dir)
    if a.show:
        spark.read.parquet(a.out_dir).show(a.show, truncate=False)


if __name__ == "__main__":
    main()
