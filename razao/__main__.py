"""Command line: ``python -m razao`` (or ``spark-submit razao/__main__.py``).

``sync DATA OUT [--state LEDGER]``
    Batch synchronisation of every tenant into ``OUT`` (ledger, quarantine,
    acknowledgement outbox); with ``--state`` the run merges into an earlier
    ledger snapshot instead of folding from empty state.
``responses LANDED MASTERS OUT [--state LEDGER]``
    The same from landed feed responses, JSON files of envelope arrays.
``company DATA TENANT SERIAL OUT [--state LEDGER]``
    Synchronise only the company of one terminal.
``repair receipts|lines|taxes RUN DATA [--state LEDGER]``
    After the catalog in ``DATA`` was corrected, make good what an earlier
    run left in quarantine, dropped or could not tax. ``--state`` is the
    ledger that the run started from, if any.
``stream LANDING MASTERS OUT CHECKPOINT [--once] [--responses]``
    Keep the ledger in ``OUT`` current as envelope files land in ``LANDING``,
    or with ``--responses`` the feed's JSON responses; ``--once`` processes
    what has landed and stops.
``report NAME DATA [--out PATH]``
    Run one report job of ``razao.plans`` (e.g. ``daily_sales_by_company``)
    and show it, or write it as Parquet to ``PATH``. For ledger reports,
    ``DATA`` may also be a stored ledger, which is read without parsing the feed.
"""

from __future__ import annotations

import argparse

from razao.plans import documents, events, quality, repairs, reports, routing
from razao.plans.ledger import run_sync, sync_company, sync_responses
from razao.session import build_session
from razao.sources.tables import load_inputs, load_masters
from razao.streaming.ledger_stream import start_ledger_stream

REPORT_MODULES = [documents, routing, events, quality, reports]


def find_report(name: str):
    for module in REPORT_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="razao", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    s = sub.add_parser("sync")
    s.add_argument("data")
    s.add_argument("out")
    s.add_argument("--state")
    responses = sub.add_parser("responses")
    company = sub.add_parser("company")
    repair = sub.add_parser("repair")
    repair.add_argument("what", choices=["receipts", "lines", "taxes"])
    for command, names in ((responses, ("landed", "masters", "out")), (company, ("data", "tenant", "serial", "out")),
                           (repair, ("run", "data"))):
        for name in names:
            command.add_argument(name)
        command.add_argument("--state")
    st = sub.add_parser("stream")
    for arg in ("landing", "masters", "out", "checkpoint"):
        st.add_argument(arg)
    st.add_argument("--once", action="store_true")
    st.add_argument("--responses", action="store_true")
    st.add_argument("--files-per-batch", type=int, default=1)
    r = sub.add_parser("report")
    r.add_argument("name")
    r.add_argument("data")
    r.add_argument("--out")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "sync":
        result = run_sync(spark, load_inputs(spark, args.data), args.out, args.state)
        result.ledger.headers.groupBy("tenant").count().show(truncate=False)
    elif args.command == "responses":
        sync_responses(spark, load_masters(spark, args.masters), args.landed, args.out, args.state)
    elif args.command == "company":
        sync_company(spark, load_inputs(spark, args.data), args.tenant, args.serial, args.out, args.state)
    elif args.command == "repair":
        inputs = load_masters(spark, args.data)
        if args.what == "receipts":
            result = repairs.retry_quarantine(spark, inputs, args.run, args.state)
        else:
            job = repairs.backfill_dropped_lines if args.what == "lines" else repairs.backfill_line_taxes
            result = job(spark, inputs, args.run)
        print(f"added or changed: {result.added.count()}, left out: {result.left_out.count()}")
    elif args.command == "stream":
        query = start_ledger_stream(spark, args.landing, args.masters, args.out,
                                    args.checkpoint, args.files_per_batch,
                                    available_now=args.once, responses=args.responses)
        query.awaitTermination()
    else:
        df = find_report(args.name)(spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)


if __name__ == "__main__":
    main()
