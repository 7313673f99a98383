"""Command line: plan or publish one batch of one source system.

    python -m slicewright plan      --tables DIR --system crm --batch 2026012801
    python -m slicewright run-batch --tables DIR --warehouse DIR --system crm \\
        --batch 2026012801 --environment dev --run-date 2026-01-29

``--tables`` is a folder of ``<table>.parquet`` control and published tables.
``run-batch`` keeps its targets and ledger under ``--warehouse``: targets
``<db>.mart.wh_*`` start as the folder's warehouse tables and the ledger as its
ingest ledger until first written, so repeated runs against the same
warehouse continue where the last one stopped.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from slicewright.functions.flags import database_name
from slicewright.operators import planning
from slicewright.plans.runs import BatchRun, run_batch
from slicewright.plans.spec import DEFAULT_RUN, RunSpec
from slicewright.session import build_session
from slicewright.sources.filetable import Warehouse
from slicewright.sources.folder import SourceCatalog, TableFolder


def _spec(args: argparse.Namespace) -> RunSpec:
    return RunSpec(source_system=args.system, batch=args.batch, environment=args.environment,
                   base_database=args.base,
                   run_date=_dt.date.fromisoformat(args.run_date) if args.run_date
                   else _dt.date.today())


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="slicewright", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("plan", "run-batch"):
        p = sub.add_parser(name)
        p.add_argument("--tables", required=True)
        p.add_argument("--system", default=DEFAULT_RUN.source_system)
        p.add_argument("--batch", default=DEFAULT_RUN.batch)
        p.add_argument("--environment", default=DEFAULT_RUN.environment)
        p.add_argument("--base", default=DEFAULT_RUN.base_database)
        p.add_argument("--run-date", default=None)
        p.add_argument("--master", default=None)
        if name == "run-batch":
            p.add_argument("--warehouse", required=True)
            p.add_argument("--time-limit", type=float, help="most seconds that the load of one table may take")
        else:
            p.add_argument("--output", required=True, help="new folder for the plan")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master)
    spec = _spec(args)
    folder = TableFolder(spark, args.tables)
    if args.command == "plan":
        work = planning.pending_work(folder.file_log(), folder.ledger(), folder.config(),
                                     spec.source_system, spec.batch)
        plan = planning.load_plan(work, folder.rules(), spec.source_system, spec.base_database,
                                  spec.environment)
        plan.select(*planning.LOAD_PLAN_COLUMNS).write.parquet(args.output)
        print(f"{spark.read.parquet(args.output).count()} work items written to {args.output}")
        return 0
    db = database_name(spec.base_database, spec.environment)
    root = args.warehouse.rstrip("/")
    seeds = {f"{db}.mart.{n}": folder.read(n) for n in ("wh_claim_lines", "wh_member_profiles")}
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    run = BatchRun(spark, folder,
                   BatchRun.ledger_table(spark, f"{root}/control/ingest_ledger",
                                         seed=folder.ledger()),
                   SourceCatalog.lake_from_folder(spark, folder, spec.lake_schema,
                                                  spec.lake_tables),
                   Warehouse(spark, f"{root}/targets", seeds=seeds),
                   f"{root}/runs/{spec.source_system}-{spec.batch}-{stamp}")
    ledger = run_batch(run, spec, time_limit=args.time_limit)
    (ledger.groupBy("load_status").count().orderBy("load_status").show(truncate=False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
