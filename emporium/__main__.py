"""Command line: refresh the stored warehouse or compute one dataset.

    python -m emporium refresh DATA_DIR
    python -m emporium dataset NAME DATA_DIR [--rows N] [--output FOLDER]

``refresh`` processes every landed file not yet processed and prints the row
count of each stored table. ``dataset`` computes one batch dataset
(``emporium.plans.jobs``) and shows it or writes it as Parquet.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from emporium.plans import jobs
from emporium.streaming.refresh import StoredWarehouse


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="emporium", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="process newly landed files through bronze, silver and gold")
    refresh.add_argument("data_dir")
    dataset = sub.add_parser("dataset", help="compute one dataset")
    dataset.add_argument("name", choices=sorted(jobs.__all__))
    dataset.add_argument("data_dir")
    dataset.add_argument("--rows", type=int, default=20, help="rows to show")
    dataset.add_argument("--output", help="write the dataset as Parquet to this folder instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("emporium").getOrCreate()
    if args.command == "refresh":
        store = StoredWarehouse(spark, args.data_dir)
        runs = store.refresh()
        print(f"committed runs: {runs}")
        store.dataset_counts().show(truncate=False)
    else:
        df = getattr(jobs, args.name)(spark, args.data_dir)
        if args.output:
            df.write.mode("overwrite").parquet(args.output)
        else:
            df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
