"""Command-line runner.

    python -m costsplit daily --data DIR --store DIR [--as-of YYYY-MM-DD] [--rewind-to YYYY-MM-DD]
    python -m costsplit daily --database NAME --store DIR --table query_history=system.query_history ... [--as-of ...]
    python -m costsplit job NAME --data DIR --out DIR
    python -m costsplit jobs

``daily`` runs the incremental allocation into the cost table under
``--store`` (rewinding the checkpoint first when asked). With ``--database``,
the cost table and checkpoint are tables of that database, and with ``--table``
the four inputs are catalog tables instead of files. ``job`` runs one
named quarter-close job and writes its result as Parquet. The session is
taken from ``spark-submit`` when there is one, else a local session is
started.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from costsplit.session import build_session

    return build_session()


def _job_names() -> list[str]:
    from costsplit.plans import quarter_close

    return sorted(
        name
        for name, fn in inspect.getmembers(quarter_close, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == quarter_close.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="costsplit", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    d = sub.add_parser("daily", help="allocate closed days after the stored checkpoint")
    source = d.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder with the input tables")
    source.add_argument("--table", action="append", metavar="INPUT=NAME", help="catalog table of one input; give all four")
    d.add_argument("--database", help="database of the cost table and checkpoint; missing tables are created")
    d.add_argument("--store", required=True, help="folder of the cost table and checkpoint (shared storage)")
    d.add_argument("--as-of", default=None, help="run date; days before it are allocated (default: today, UTC)")
    d.add_argument("--rewind-to", default=None, help="set the checkpoint to this date first")
    j = sub.add_parser("job", help="run one named job and write its result")
    j.add_argument("name", choices=_job_names())
    j.add_argument("--data", required=True)
    j.add_argument("--out", required=True)
    sub.add_parser("jobs", help="list the named jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        print("\n".join(_job_names()))
        return 0
    spark = _session()
    if args.command == "daily":
        from costsplit.plans import catalog, daily
        from costsplit.plans.store import CostStore
        from costsplit.sources.readers import INPUT_NAMES, read_allocation_inputs, read_named_inputs

        as_of = dt.date.fromisoformat(args.as_of) if args.as_of else dt.datetime.now(dt.timezone.utc).date()
        if args.table:
            names = dict(t.partition("=")[::2] for t in args.table)
            if set(names) != set(INPUT_NAMES):
                parser.error(f"--table must name each of {', '.join(INPUT_NAMES)} once")
            inputs = read_named_inputs(spark, names)
        else:
            inputs = read_allocation_inputs(spark, args.data)
        store = catalog.open_store(spark, args.database, args.store) if args.database else CostStore(spark, args.store)
        if args.rewind_to:
            result = daily.reprocess(store, inputs, as_of, dt.date.fromisoformat(args.rewind_to))
        else:
            result = daily.run_daily(store, inputs, as_of)
        print(f"checkpoint {result.checkpoint_before} -> {result.checkpoint_after}, {len(result.days_written)} days written")
        return 0
    from costsplit.plans import quarter_close

    getattr(quarter_close, args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
