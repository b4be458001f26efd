"""Run a normalization job from the command line.

    python -m relform media    --input titles.csv   --out /data/normalized/media  [--sql PATH] [--csv DIR]
    python -m relform sales    --input data.csv     --out /data/normalized/sales  [--sql PATH] [--csv DIR]
    python -m relform clinical --input dataset.csv  --out /data/normalized/clinical [--sql PATH] [--csv DIR]

``--input`` is a CSV file or folder of CSV files (read with per-file encoding
fallback and type inference) or a Parquet table. The tables are written as one
committed set under ``--out``, together with what could not be read
(``unreadable_records``) or is refused by the target (``quarantine``). ``--sql`` also
writes the PostgreSQL script and ``--csv`` one CSV folder per table. Sales deliveries may
write dates in any of the known formats; the one that reads most dates is taken unless
``--date-format`` names another. Spark settings come from ``spark-submit`` or the
environment; ``spark.checkpoint.dir`` must name a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import functions as F

from relform.functions.dates import parse_ts
from relform.operators.export import write_csv_tables, write_script
from relform.plans import clinical, exports, loads, media, sales
from relform.plans.date_formats import date_formats, with_dates
from relform.session import build_session
from relform.sources.csv import read_csv

JOBS = {
    "media": (loads.load_media, media.media_tables, exports.media_script_rows),
    "sales": (loads.load_sales, sales.sales_tables, exports.sales_script_rows),
    "clinical": (loads.load_clinical, clinical.clinical_tables, exports.clinical_script_rows),
}


def dated(lines, date_format: str | None):
    """Invoice lines with their dates read in ``date_format``, or in the format that fits best."""
    if date_format:
        return lines.withColumn("InvoiceDate", parse_ts("InvoiceDate", date_format))
    one = lines.withColumn("_delivery", F.lit(0))
    return with_dates(one, date_formats(one, "_delivery"), "_delivery").drop("_delivery")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="relform", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--sql")
    parser.add_argument("--csv")
    parser.add_argument("--date-format", help="such as yyyy-MM-dd HH:mm (sales only)")
    args = parser.parse_args(argv)
    spark = build_session(f"relform-{args.job}")
    load, build_tables, build_script = JOBS[args.job]
    if args.input.lower().endswith(".parquet"):
        data, unreadable = spark.read.parquet(args.input), None
    else:
        data, unreadable = read_csv(spark, args.input)
    if args.job == "sales":
        data = dated(data, args.date_format)
    print(load(data, args.out, unreadable))
    if args.sql:
        print(args.sql, write_script(build_script(data), args.sql), "statements")
    if args.csv:
        for name, rows, _ in write_csv_tables(build_tables(data), args.csv):
            print(name, rows)


if __name__ == "__main__":
    main()
