"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files ridewise.zip ridewise/__main__.py plans.car_features.car_features \
        /data/tables /data/out/car_features
    python -m ridewise plans.profiling.describe_columns /data/tables /tmp/describe --param digits=2

The job is named by its dotted path inside the package; it is called with
``(spark, data_dir, **params)``.  Numeric parameter values are parsed as numbers.
"""

from __future__ import annotations

import argparse
import importlib


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ridewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="dotted path of the job inside ridewise, e.g. plans.car_features.car_features")
    parser.add_argument("data_dir", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", help="where the result is written as Parquet")
    parser.add_argument("--param", action="append", default=[], help="keyword parameter name=value")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)

    from ridewise.session import build_session

    module, _, name = f"ridewise.{args.job}".rpartition(".")
    job = getattr(importlib.import_module(module), name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(master=args.master)
    job(spark, args.data_dir, **{k: _value(v) for k, v in params.items()}).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
