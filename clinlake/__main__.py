"""Command line: run one job over a folder of landed tables.

    python -m clinlake fact_readmission /data/landing --output /data/gold/fact_readmission
    python -m clinlake ade_kpi_refresh /data/landing
    python -m clinlake --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from clinlake import jobs, refresh_jobs


def available() -> dict:
    out = {}
    for module in (jobs, refresh_jobs):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="clinlake", description=__doc__, formatter_class=argparse.RawTextHelpFormatter)
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("landing", nargs="?", help="folder holding hl7_lines, csv_lines, ccda_docs, allergen_codes, drug_rules")
    p.add_argument("--output", help="write the job's result here as Parquet (overwrite)")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default: taken from spark-submit")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = p.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.landing:
        p.error("unknown job or missing landing folder")
    from clinlake.session import build_session

    spark = build_session(args.master)
    df = table[args.job](spark, args.landing)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
        print(f"{args.job}: wrote {args.output}")
    else:
        print(f"{args.job}: {df.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
