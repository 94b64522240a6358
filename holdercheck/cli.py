"""Command-line interface with one subcommand per job, each run against the warehouse given by ``--warehouse``."""

from __future__ import annotations

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators import diff, intake, lookup, quality, reports
from holdercheck.operators.queue import ClaimPolicy
from holdercheck.operators.reports import ReportFilter
from holdercheck.plans import (
    access,
    claims,
    cycles,
    end_to_end,
    lookups,
    maintenance,
    promotion,
    recording,
    reporting,
    scoring,
    staging,
)
from holdercheck.plans.exchange import get_unresolved_rejected_files
from holdercheck.plans.preview import DryRunWarehouse
from holdercheck.schemas import SCHEMAS, partition_columns
from holdercheck.session import build_session
from holdercheck.sources.batch_files import Exchange
from holdercheck.sources.contact_files import list_files, read_lines
from holdercheck.sources.database import Database
from holdercheck.sources.filesystem import Folder
from holdercheck.sources.tables import rebalance_by_partition
from holdercheck.sources.warehouse import ChangeSet, Warehouse
from holdercheck.streaming.exchange import MAX_CONSECUTIVE_REJECTS, watch_exchange
from holdercheck.streaming.intake import (
    MAX_FILES_PER_TRIGGER,
    promote_arriving_rows,
    stage_arriving_files,
)
from holdercheck.streaming.reports import maintain_daily_agg, maintain_pair_status
from holdercheck.streaming.results import alert_on_timeouts, apply_arriving_results

Option = tuple[str, dict[str, Any]]
Handler = Callable[[Warehouse, Namespace], None]

COMMANDS: dict[str, tuple[Handler, Sequence[Option]]] = {}

STREAMS = {
    "files": stage_arriving_files,
    "staged-rows": promote_arriving_rows,
    "exchange": watch_exchange,
    "results": apply_arriving_results,
    "daily-table": maintain_daily_agg,
    "pair-status": maintain_pair_status,
}

# These commands only modify tables, so they support --preview.
DRY_RUN_COMMANDS = (
    "init",
    "stage",
    "recover",
    "promote",
    "ingest",
    "claim",
    "apply",
    "release",
    "repair",
    "erase",
    "purge",
)


def option(name: str, description: str, **kwargs: Any) -> Option:
    """Define a command argument as its name and the keyword arguments for ``add_argument``."""
    return name, {"help": description, **kwargs}


def command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a handler as a command; its docstring becomes the help text."""

    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


LANDING_PATH_OPTION = option("path", "a contact list, or a folder of them")
TABLE_OPTION = option(
    "table", "a table of the warehouse", choices=list(SCHEMAS), metavar="table"
)
DRY_RUN_OPTION = option(
    "--dry-run", "report what would change, and change nothing", action="store_true"
)
ATTRIBUTED_OPTION = option(
    "--attributed",
    "split the daily table by company, vendor and origin",
    action="store_true",
)
CHECKPOINT_OPTION = option(
    "checkpoint", "the folder in which the stream remembers its progress"
)
TRIGGER_INTERVAL_OPTION = option(
    "--every",
    "keep running at this interval, such as '5 minutes', instead of stopping when caught up",
)
CYCLE_SIZE_OPTION = option(
    "--size", "attempts per batch", type=int, default=cycles.CYCLE_BATCH_SIZE
)
RESOLVER_OPTIONS = (
    option(
        "--pages",
        "answer from this Parquet table of portal pages (default: the table lookup_pages)",
    ),
    option("--answers", "answer from this Parquet table of answers"),
    option(
        "--service",
        "answer from a live service; MODULE:FUNCTION opens a session",
        type=pkgutil.resolve_name,
    ),
    option(
        "--sessions", "the most sessions of the service at once", type=int, default=8
    ),
    option(
        "--pause",
        "seconds to wait after the service failed to answer",
        type=float,
        default=2.0,
    ),
)
SAVE_EVERY_OPTION = option(
    "--save-every", "save the answers after this many rows of a batch", type=int
)
RESUME_OPTIONS = (
    option(
        "--afresh",
        "look an unfinished batch up again from its start",
        action="store_true",
    ),
    SAVE_EVERY_OPTION,
)
CLAIM_POLICY_OPTIONS = (
    option(
        "--statuses",
        "the statuses to claim, in order, such as: pending reprocess",
        nargs="+",
        default=["pending"],
    ),
    option("--deduplicate", "claim only one attempt of each pair", action="store_true"),
)
FILTER_OPTIONS = {
    dimension: option(
        f"--{dimension}", f"keep only these {dimension}", nargs="+", default=()
    )
    for dimension in ("days", "months", "companies", "origins")
}


def _build_resolver(warehouse: Warehouse, args: Namespace) -> lookup.Resolver:
    if args.service:
        return lookup.service(args.service, args.sessions, pause=args.pause)
    if args.answers:
        return lookup.make_table_resolver(warehouse.spark.read.parquet(args.answers))
    if args.pages:
        return lookup.make_page_resolver(warehouse.spark.read.parquet(args.pages))
    if "lookup_pages" not in (tables := warehouse.current()):
        raise SystemExit("say where answers come from: --service, --answers or --pages")
    return lookup.make_page_resolver(tables["lookup_pages"])


def _show(df: DataFrame, args: Namespace) -> None:
    df.show(args.rows, truncate=False)


@command(
    "init",
    option(
        "--snapshot",
        "start from the <table>.parquet files in this folder, without copying them",
    ),
    option(
        "--partition",
        "copy the changing tables, so that jobs do not scan their history",
        action="store_true",
    ),
)
def _init(warehouse: Warehouse, args: Namespace) -> None:
    """Create the warehouse, or bring its catalogue of answers up to date."""
    if args.snapshot:
        snapshot, tables = Folder(warehouse.spark, args.snapshot), warehouse.current()
        new_tables = [
            table
            for table in SCHEMAS
            if table not in tables and snapshot.has(f"{table}.parquet")
        ]
        tables = warehouse.attach(
            {table: snapshot / f"{table}.parquet" for table in new_tables}
        )
        if args.partition:
            rebalanced = {
                table: rebalance_by_partition(tables[table], table)
                for table in new_tables
                if partition_columns(table)
            }
            warehouse.commit(tables, ChangeSet(replace=rebalanced))
    _show(maintenance.seed_catalog(warehouse).orderBy("id"), args)


@command("inspect", LANDING_PATH_OPTION)
def _inspect(warehouse: Warehouse, args: Namespace) -> None:
    """Show what staging would do with each file, and which files are copies of others."""
    lines_df = read_lines(warehouse.spark, args.path)
    tables = warehouse.current()
    duplicates_df = intake.find_duplicate_files(lines_df, tables["imports"]).select(
        "filename", "is_duplicate", "original"
    )
    plan_df = staging.plan_staging(tables, lines_df).drop("header", "open_id")
    _show(plan_df.join(duplicates_df, "filename").orderBy("filename"), args)


@command("quarantine", LANDING_PATH_OPTION)
def _quarantine(warehouse: Warehouse, args: Namespace) -> None:
    """Store the lines that staging skips, and count them by file and reason."""
    quarantined_df = staging.quarantine_lines(
        warehouse, read_lines(warehouse.spark, args.path)
    )["quarantined_lines"]
    _show(
        quarantined_df.groupBy("filename", "reason")
        .count()
        .orderBy("filename", "reason"),
        args,
    )


@command(
    "stage",
    LANDING_PATH_OPTION,
    option("--root", "name files in the ledger by their path below this folder"),
    option(
        "--skip-copies",
        "skip lists whose content was staged under another name",
        action="store_true",
    ),
    DRY_RUN_OPTION,
)
def _stage(warehouse: Warehouse, args: Namespace) -> None:
    """Load new contact lists into staging."""
    print(
        staging.stage_files(
            warehouse, args.path, args.now, args.root, args.dry_run, args.skip_copies
        )
    )


@command("recover", LANDING_PATH_OPTION)
def _recover(warehouse: Warehouse, args: Namespace) -> None:
    """Remove half-staged imports whose files are still there."""
    staging.recover_interrupted(warehouse, list_files(warehouse.spark, args.path))


@command(
    "promote",
    option("--import-id", "promote only this import", type=int),
    DRY_RUN_OPTION,
)
def _promote(warehouse: Warehouse, args: Namespace) -> None:
    """Merge waiting staged rows into the entity tables and the queue."""
    print(promotion.promote(warehouse, args.now, args.import_id, args.dry_run).totals())


@command("ingest", LANDING_PATH_OPTION)
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Stage and promote."""
    staged, promoted = end_to_end.ingest(warehouse, args.path, args.now)
    print(staged, promoted.totals(), sep="\n")


@command(
    "claim",
    option("--size", "attempts in the batch", type=int),
    *CLAIM_POLICY_OPTIONS,
    DRY_RUN_OPTION,
)
def _claim(warehouse: Warehouse, args: Namespace) -> None:
    """Claim the next batch and export it."""
    claim = claims.claim_batch(
        warehouse,
        args.now,
        args.size,
        args.dry_run,
        ClaimPolicy(args.statuses, args.deduplicate),
    )
    location_text = (
        f"in {claim.exchange.root}" if claim.exchange else "and was not written"
    )
    print(f"batch {claim.batch_id} has {claim.size} attempts {location_text}")


@command(
    "lookup",
    option("exchange", "the folder that 'claim' exported"),
    *RESOLVER_OPTIONS,
    *RESUME_OPTIONS,
)
def _lookup(warehouse: Warehouse, args: Namespace) -> None:
    """Answer exported batches and write their result files."""
    exchange = Exchange(args.exchange)
    resolver = _build_resolver(warehouse, args)
    results_df = lookups.run_batch_lookups(
        warehouse.spark, exchange, resolver, not args.afresh, args.save_every
    )
    _show(results_df.groupBy("flag").count(), args)


@command(
    "apply",
    option("manifests", "a JSON manifest, or a folder of them"),
    option("results", "a result CSV, or a folder of them"),
    option(
        "--batch-id", "the batch of files that lie in no batch_id=<n> folder", type=int
    ),
    DRY_RUN_OPTION,
)
def _apply(warehouse: Warehouse, args: Namespace) -> None:
    """Record result files in the history."""
    applied = recording.apply_result_files(
        warehouse, args.manifests, args.results, args.now, args.batch_id, args.dry_run
    )
    _show(applied.outcomes.groupBy("outcome").count(), args)


@command("release")
def _release(warehouse: Warehouse, args: Namespace) -> None:
    """Return stale claims to the queue."""
    print(claims.release_stale_claims(warehouse, args.now), "claims released")


@command(
    "cycle",
    CYCLE_SIZE_OPTION,
    *RESOLVER_OPTIONS,
    *RESUME_OPTIONS,
    *CLAIM_POLICY_OPTIONS,
)
def _cycle(warehouse: Warehouse, args: Namespace) -> None:
    """Claim a batch, look it up and record the answers."""
    resolver = _build_resolver(warehouse, args)
    policy = ClaimPolicy(args.statuses, args.deduplicate)
    cycles.run_cycle(
        warehouse,
        resolver,
        args.now,
        args.size,
        not args.afresh,
        args.save_every,
        policy,
    )
    _show(
        cycles.build_cycle_reports(warehouse.current()).orderBy(F.desc("started_at")),
        args,
    )


@command(
    "verify-all",
    option("--size", "attempts per batch", type=int),
    *RESOLVER_OPTIONS,
    SAVE_EVERY_OPTION,
)
def _verify_all(warehouse: Warehouse, args: Namespace) -> None:
    """Check every waiting pair once, and update the daily table."""
    cycles.verify_whole_queue(
        warehouse,
        _build_resolver(warehouse, args),
        args.now,
        args.size,
        args.save_every,
    )
    _show(
        cycles.build_cycle_reports(warehouse.current()).orderBy(F.desc("started_at")),
        args,
    )


@command(
    "loop", option("cycles", "how many", type=int), CYCLE_SIZE_OPTION, *RESOLVER_OPTIONS
)
def _loop(warehouse: Warehouse, args: Namespace) -> None:
    """Run several cycles, timed a minute apart from --now."""
    report_df = cycles.run_loop(
        warehouse, _build_resolver(warehouse, args), args.now, args.cycles, args.size
    )
    _show(report_df.orderBy("cycle"), args)


@command("run", LANDING_PATH_OPTION, CYCLE_SIZE_OPTION, *RESOLVER_OPTIONS)
def _run(warehouse: Warehouse, args: Namespace) -> None:
    """Ingest, run one cycle and refresh the reports."""
    dashboard = end_to_end.run_pipeline(
        warehouse, args.path, _build_resolver(warehouse, args), args.now, args.size
    )
    _show(dashboard.files.orderBy(F.desc("import_id")), args)


@command("refresh", ATTRIBUTED_OPTION)
def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild the three report tables."""
    failures = reporting.refresh_reports(warehouse, attributed=args.attributed)
    _show(reporting.describe_reports(warehouse.current(), list(failures)), args)
    if failures:
        raise SystemExit(f"could not refresh {', '.join(failures)}")


@command("merge-daily", ATTRIBUTED_OPTION)
def _merge_daily(warehouse: Warehouse, args: Namespace) -> None:
    """Add new checks to the daily table without recounting the history."""
    reporting.merge_daily(warehouse, attributed=args.attributed)


@command(
    "dashboard",
    *FILTER_OPTIONS.values(),
    option("--vendor", "keep only this vendor", default=()),
)
def _dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Show the daily summary, the answers by message and the results by file."""
    dashboard = reporting.dashboard(
        warehouse,
        ReportFilter(args.days, args.months, args.vendor, args.companies, args.origins),
    )
    dashboard.summary.orderBy("day").show(dashboard.summary.count(), truncate=False)
    _show(dashboard.messages.orderBy("place"), args)
    _show(dashboard.files.orderBy(F.desc("loaded_on"), F.desc("import_id")), args)


@command("options", option("--vendor", "only this vendor's"))
def _options(warehouse: Warehouse, args: Namespace) -> None:
    """List what the dashboard can be filtered by, vendor by vendor."""
    _show(
        reporting.get_filter_options(warehouse, args.vendor).orderBy(
            "vendor", "kind", "value"
        ),
        args,
    )


@command(
    "reconcile",
    FILTER_OPTIONS["days"],
    FILTER_OPTIONS["months"],
    FILTER_OPTIONS["companies"],
)
def _reconcile(warehouse: Warehouse, args: Namespace) -> None:
    """Compare the attributed daily table with the attempts, unexplained differences first."""
    reconciliation_df = reporting.reconcile_filters(
        warehouse, ReportFilter(args.days, args.months, companies=args.companies)
    )
    _show(reconciliation_df.orderBy("ok", "kind", "day", "company"), args)


@command("check")
def _check(warehouse: Warehouse, args: Namespace) -> None:
    """Count the violations of each structural rule of the dashboard."""
    tables = warehouse.current()
    daily_df = tables["daily_agg"]
    report_dfs = reports.build_daily_summary(
        daily_df
    ), reports.compute_message_distribution(daily_df)
    _show(quality.check_reports(daily_df, *report_dfs, tables["attempts"]), args)


@command("export", option("folder", "a new folder"))
def _export(warehouse: Warehouse, args: Namespace) -> None:
    """Write the confirmed pairs with their contact details."""
    print(
        reporting.export_verified_contacts(warehouse, args.folder).count(),
        "pairs exported",
    )


@command(
    "annotate",
    option("folder", "a new folder"),
    option("--import-id", "only this import", type=int),
)
def _annotate(warehouse: Warehouse, args: Namespace) -> None:
    """Write the delivered lists with the verdict on each row."""
    print(
        reporting.export_annotated_lists(
            warehouse, args.folder, args.import_id
        ).count(),
        "rows exported",
    )


@command(
    "train",
    option("model", "a new folder"),
    option("cutoff", "hold out later checks", type=datetime.fromisoformat),
)
def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Learn which pairs are likely to be confirmed."""
    print(
        "holdout ROC AUC:",
        scoring.train_model(warehouse.current(), args.cutoff, args.model).holdout_auc,
    )


@command(
    "score",
    option("model", "the folder that 'train' wrote"),
    option("folder", "a new folder for the scores"),
)
def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Score every unit with a stored model."""
    scoring.score_units(warehouse.current(), args.model).write.parquet(args.folder)


@command(
    "sql",
    option(
        "query",
        "Spark SQL over the tables and the views pending_pairs and active_holders",
    ),
)
def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Show the result of a query."""
    access.register_views(warehouse.current())
    _show(warehouse.spark.sql(args.query), args)


@command(
    "pull",
    TABLE_OPTION,
    option("query", "SQL for the database, with the table's column names"),
)
def _pull(warehouse: Warehouse, args: Namespace) -> None:
    """Add new rows to a table from the database that spark.holdercheck.jdbc.url names."""
    access.import_from_database(
        warehouse,
        Database.from_settings(warehouse.spark),
        args.table,
        args.query,
        args.now,
    )


@command("push", TABLE_OPTION, option("target", "the table in the database"))
def _push(warehouse: Warehouse, args: Namespace) -> None:
    """Append a table to one in the database that spark.holdercheck.jdbc.url names."""
    Database.from_settings(warehouse.spark).append(
        warehouse.current()[args.table], args.target
    )


@command("audit")
def _audit(warehouse: Warehouse, args: Namespace) -> None:
    """Count the rows that break each constraint."""
    tables = warehouse.current()
    _show(
        quality.check_constraints(
            {name: tables[name] for name in quality.AUDITED_TABLES}
        ),
        args,
    )


@command("repair")
def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Fix misspelt statuses and requeue attempts that have no response."""
    _show(
        maintenance.repair_statuses(warehouse)
        .groupBy("table_name", "old_status", "new_status")
        .count(),
        args,
    )


@command(
    "erase",
    option("condition", "SQL over the customers table, such as \"vendor = 'vendor5'\""),
)
def _erase(warehouse: Warehouse, args: Namespace) -> None:
    """Delete customers together with everything that they own."""
    affected_df = maintenance.cascade_delete(warehouse, {"customers": args.condition})
    _show(affected_df.groupBy("table_name", "action").count(), args)


@command("purge")
def _purge(warehouse: Warehouse, args: Namespace) -> None:
    """Delete disabled units, retired answers and unfinished imports."""
    _show(
        maintenance.cascade_delete(warehouse, maintenance.OBSOLETE_ROW_CONDITIONS)
        .groupBy("table_name", "action")
        .count(),
        args,
    )


@command(
    "diff",
    option("before", "a Parquet file or folder"),
    option("after", "another version of it"),
    option("--keys", "the columns that identify a row", nargs="+", default=["id"]),
)
def _diff(warehouse: Warehouse, args: Namespace) -> None:
    """Compare two versions of any table."""
    versions = [
        warehouse.spark.read.parquet(path) for path in (args.before, args.after)
    ]
    _show(diff.count_changes(*versions, args.keys), args)
    _show(
        diff.changed_cells(*versions, args.keys).orderBy(*args.keys, "column_name"),
        args,
    )


@command("rejects")
def _rejects(warehouse: Warehouse, args: Namespace) -> None:
    """List the damaged files that the exchange stream has set aside, newest first."""
    rejected_df = get_unresolved_rejected_files(warehouse.current()).select(
        "seen_at", "batch_id", "reason", "path"
    )
    _show(rejected_df.orderBy(F.desc("seen_at"), "path"), args)


@command(
    "stream",
    option("kind", "what to follow", choices=list(STREAMS)),
    option("inbox", "where it arrives"),
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    option(
        "--max-files",
        "of 'files': the most lists in one increment",
        type=int,
        default=MAX_FILES_PER_TRIGGER,
    ),
    option(
        "--max-rejects",
        "of 'exchange': stop after this many damaged files in a row; 0 never stops",
        type=int,
        default=MAX_CONSECUTIVE_REJECTS,
    ),
)
def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Follow a folder, and keep the warehouse current."""
    limits = {
        "files": {"max_files": args.max_files},
        "exchange": {"max_rejects": args.max_rejects},
    }.get(args.kind, {})
    STREAMS[args.kind](
        warehouse, args.inbox, args.checkpoint, args.every, **limits
    ).awaitTermination()


@command(
    "timeouts",
    option("claims", "the inbox of manifest records"),
    option("results", "that of results"),
    CHECKPOINT_OPTION,
    TRIGGER_INTERVAL_OPTION,
    option(
        "--grace",
        "minutes that a result may take to reach its inbox",
        type=float,
        default=10.0,
    ),
)
def _timeouts(warehouse: Warehouse, args: Namespace) -> None:
    """Store an alert for every claim that got no result in time."""
    clock_lag = datetime.now() - args.now + timedelta(minutes=args.grace)
    paths = args.claims, args.results, args.checkpoint
    alert_on_timeouts(
        warehouse, *paths, args.every, clock=lambda: datetime.now() - clock_lag
    ).awaitTermination()


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each registered command."""
    parser = ArgumentParser(
        prog="holdercheck",
        description="Verify that customers hold their utility accounts.",
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--rows", type=int, default=400, help="the most rows to print of a table"
    )
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now().replace(microsecond=0),
        help="the time of the job; repeat it to restart a cycle, loop or run",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, preview=False)
        if name in DRY_RUN_COMMANDS:
            subparser.add_argument(
                "--preview",
                action="store_true",
                help="only show the cells that would change",
            )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("holdercheck").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(args.master), args.warehouse)
    if not args.preview:
        args.handler(warehouse, args)
        return
    dry_run_warehouse = DryRunWarehouse(warehouse)
    args.handler(dry_run_warehouse, args)
    _show(dry_run_warehouse.summary(), args)
    _show(
        dry_run_warehouse.changed_cells().orderBy("table_name", "id", "column_name"),
        args,
    )
