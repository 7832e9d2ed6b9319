"""Command-line interface. Each command runs one schedulable job and exits with 1 if data validation fails."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallhouse.insights import queries as insight_queries
from stallhouse.landing import backfill, manifest, preview
from stallhouse.landing import queries as landing_queries
from stallhouse.landing.load import load_landed
from stallhouse.landing.zone import LandingZone
from stallhouse.learning import queries as learning_queries
from stallhouse.models import queries as model_queries
from stallhouse.models.catalog import Models, find_stale_models
from stallhouse.plans import build, elt, incremental, seller_history
from stallhouse.plans import queries as plan_queries
from stallhouse.plans.export import DashboardExport
from stallhouse.quality import gate
from stallhouse.quality import queries as quality_queries
from stallhouse.quality.quarantine import Quarantine
from stallhouse.scratch import materialize
from stallhouse.session import get_cluster_session
from stallhouse.sources.csv_files import csv_writer
from stallhouse.sources.exports import RawTables, open_flat_exports
from stallhouse.sources.schemas import (
    ALL_SOURCES,
    MONTHLY_SOURCES,
    SELLERS,
    SNAPSHOT_SOURCES,
)
from stallhouse.sources.tables import Table
from stallhouse.sources.warehouse import Warehouse
from stallhouse.streaming import queries as streaming_queries
from stallhouse.streaming.inbox import Inbox
from stallhouse.streaming.jobs import JOBS

Command = Callable[[SparkSession, argparse.Namespace], bool]

QUERIES = {
    name: query
    for module in (
        model_queries,
        quality_queries,
        insight_queries,
        learning_queries,
        landing_queries,
        plan_queries,
        streaming_queries,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(query).parameters)[:2] == ["spark", "data_dir"]
}
_SOURCE_CHOICES = {
    "all": ALL_SOURCES,
    "snapshots": SNAPSHOT_SOURCES,
    **{s.name: (s,) for s in ALL_SOURCES},
}

_OPTIONS = {
    "--exports": {
        "required": True,
        "help": "folder of flat exports: raw_<source>.parquet or <source>.csv",
    },
    "--file": {
        "action": "append",
        "default": [],
        "metavar": "SOURCE=NAME",
        "help": "an export with another name",
    },
    "--landing": {"required": True, "help": "folder of landed CSV files"},
    "--snapshots": {
        "help": "folder of the snapshot files, if they land apart from the monthly ones"
    },
    "--warehouse": {"required": True, "help": "root folder of the warehouse"},
    "--quarantine": {
        "required": True,
        "help": "folder for the kept and the quarantined rows",
    },
    "--set-aside": {
        "help": "a quarantine folder for the rows that would fail the checks; the rest are published"
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--data": {"required": True, "help": "a warehouse, or a folder of flat exports"},
    "--source": {"choices": _SOURCE_CHOICES, "default": "all", "help": "what to load"},
    "--strict": {"action": "store_true", "help": "exit with 1 if any file was refused"},
    "--violations": {"help": "folder for the rows that break each failed check"},
    "--prefix": {
        "default": "",
        "help": "put before the schema names marts and analytics",
    },
    "--known-at": {
        "type": datetime.fromisoformat,
        "help": "when the list became known; leave out for the first",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the first day that a watchlist or prediction does not know",
    },
    "--contact-log": {
        "help": "Parquet table of seller_id and contact_date, for the effect of contacting sellers"
    },
    "--save": {
        "help": "folder for the result and any model; without it the first rows are shown"
    },
    "--csv": {"action": "store_true", "help": "save as CSV rather than Parquet"},
    "--inbox": {
        "required": True,
        "help": "folder with a subfolder of Parquet files per stream",
    },
    "--fixed": {
        "help": "a warehouse or flat exports, for the jobs that look up orders or sellers"
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute', rather than stop when caught up"
    },
    "statement": {"help": "a Spark SQL query"},
    "name": {
        "choices": QUERIES,
        "metavar": "NAME",
        "help": f"one of: {', '.join(QUERIES)}",
    },
    "job": {"choices": JOBS},
}
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register the decorated function as a subcommand with the given options. It must return True on success."""

    def decorator(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return decorator


def _read_exports(spark: SparkSession, args: argparse.Namespace) -> RawTables:
    return open_flat_exports(
        spark, args.exports, dict(pair.split("=", 1) for pair in args.file)
    )


def _get_landing_zone(spark: SparkSession, args: argparse.Namespace) -> LandingZone:
    return LandingZone(spark, *filter(None, (args.landing, args.snapshots)))


def _show(df: DataFrame) -> None:
    df.show(100, truncate=60)


def _write_and_show(warehouse: Warehouse, name: str, report: DataFrame) -> DataFrame:
    table = warehouse.table("audit", name)
    _show(table.replace(report))
    print(f"The whole report is in {table.path}")
    return table.read()


@_register_command("backfill", "--exports", "--file", "--landing")
def _backfill(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Split flat exports into monthly CSV files; fails if any row could not be assigned to a partition."""
    raw_tables = _read_exports(spark, args)
    backfill.write_landing_zone(spark, raw_tables, args.landing)
    audit = materialize(backfill.partition_row_audit(spark, raw_tables, args.landing))
    _show(audit)
    return audit.filter(col("status") == backfill.MISMATCH).isEmpty()


@_register_command("quarantine", "--exports", "--file", "--quarantine")
def _quarantine(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Quarantine the exported rows that would fail the data quality checks."""
    quarantine = Quarantine(spark, args.quarantine)
    quarantine.sort(_read_exports(spark, args))
    _show(quarantine.outcome_counts().orderBy("table_name", "outcome"))
    return True


@_register_command(
    "load", "--landing", "--snapshots", "--warehouse", "--source", "--strict"
)
def _load(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load landed files into the raw tables, overwriting the matching monthly partitions and snapshots."""
    rejections = load_landed(
        Warehouse(spark, args.warehouse),
        _get_landing_zone(spark, args),
        _SOURCE_CHOICES[args.source],
    )
    return not (args.strict and rejections)


@_register_command("preview", "--landing", "--warehouse")
def _preview(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Dry-run a load of the landed monthly files and show the changes. The full report is saved to audit/preview."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = LandingZone(spark, args.landing).inspect(MONTHLY_SOURCES).extracts
    report = preview.build_change_report(
        spark, lambda source: warehouse.raw_table(source).read(), extracts
    )
    _write_and_show(warehouse, "preview", report)
    return True


@_register_command("verify", "--warehouse")
def _verify(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Reconcile raw row counts with the load manifest; fails on a mismatch. Writes audit/manifest_mismatches."""
    warehouse = Warehouse(spark, args.warehouse).required()
    return _write_and_show(
        warehouse, "manifest_mismatches", manifest.manifest_mismatches(warehouse)
    ).isEmpty()


@_register_command("build", "--warehouse")
def _build(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild the star schema and the analytics tables from the raw tables."""
    _show(
        build.model_inventory(
            build.build_warehouse(Warehouse(spark, args.warehouse).required())
        )
    )
    return True


@_register_command("check", "--warehouse", "--violations")
def _check(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run all 74 data quality checks and save the report; fails if any check fails or any model is stale."""
    models = Models.of(Warehouse(spark, args.warehouse))
    stale_models = find_stale_models(models.warehouse)
    # Recompute stale models so that the report reflects the currently loaded data.
    models.stored -= set(stale_models)
    report = gate.store_report(models.warehouse, gate.check_report(models))
    _show(report.orderBy("status", *gate.CHECK_NAME))
    failed_checks = gate.failed_checks(report)
    if args.violations:
        gate.store_violations(models, failed_checks, args.violations)
    return not failed_checks and not stale_models


@_register_command("export", "--warehouse", "--output")
def _export(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Publish the KPI summary, monthly performance and scorecard as CSV."""
    for name, row_count in (
        DashboardExport(Warehouse(spark, args.warehouse), args.output).publish().items()
    ):
        print(f"Exported {row_count} row(s) to {args.output}/{name}")
    return True


@_register_command(
    "run", "--landing", "--snapshots", "--warehouse", "--output", "--set-aside"
)
def _run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load, build, check and export; a malformed file or a failed check stops the later stages and fails the run."""
    quarantine = Quarantine(spark, args.set_aside) if args.set_aside else None
    result = elt.run_elt(
        Warehouse(spark, args.warehouse),
        _get_landing_zone(spark, args).inspect(),
        args.output,
        quarantine,
    )
    _show(result.stages)
    return result.published


@_register_command(
    "clean-run",
    "--exports",
    "--file",
    "--quarantine",
    "--landing",
    "--warehouse",
    "--output",
)
def _clean_run(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Quarantine invalid rows from flat exports, land the valid rows, and run the full ELT pipeline on them."""
    quarantine = Quarantine(spark, args.quarantine)
    warehouse = Warehouse(spark, args.warehouse)
    result = elt.run_clean(
        _read_exports(spark, args), quarantine, args.landing, warehouse, args.output
    )
    _show(result.stages)
    return result.published


@_register_command("refresh", "--landing", "--warehouse", "--strict")
def _refresh(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Load new and changed monthly files and incrementally merge them into the materialized models."""
    rejections = incremental.refresh_from_landing_zone(
        Warehouse(spark, args.warehouse).required(), LandingZone(spark, args.landing)
    )
    return not (args.strict and rejections)


@_register_command("seller-history", "--warehouse", "--known-at")
def _seller_history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Merge the loaded seller snapshot into the SCD Type 2 dimension that tracks address history."""
    warehouse = Warehouse(spark, args.warehouse).required()
    seller_history.merge_snapshot(warehouse, warehouse.raw(SELLERS), args.known_at)
    return True


@_register_command("sql", "statement", "--warehouse", "--prefix")
def _sql(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run SQL against the staging views and the marts and analytics schemas."""
    build.register_for_sql(Warehouse(spark, args.warehouse), args.prefix)
    _show(spark.sql(args.statement))
    return True


@_register_command(
    "query", "name", "--data", "--as-of", "--contact-log", "--save", "--csv"
)
def _query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Compute one model, report, audit, analysis or prediction."""
    query = QUERIES[args.name]
    query_params = inspect.signature(query).parameters
    options = {
        name: vars(args)[name] for name in ("as_of", "contact_log") if vars(args)[name]
    }
    if unsupported := options.keys() - query_params:
        raise SystemExit(f"{args.name} has no use for {', '.join(unsupported)}")
    if "output_dir" in query_params:
        options["output_dir"] = args.save
    result = query(spark, args.data, **options)
    if not args.save:
        _show(result)
    elif args.csv:
        csv_writer(result).save(f"{args.save}/{args.name}")
    else:
        Table(spark, f"{args.save}/{args.name}").replace(result)
    return True


@_register_command("stream", "job", "--inbox", "--output", "--fixed", "--every")
def _stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run a streaming job, resuming from its last checkpoint."""
    sink = JOBS[args.job](Inbox(spark, args.inbox, args.fixed), args.output)
    sink.start(args.every).awaitTermination()
    _show(sink.read(spark))
    return True


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, reusing the active session if there is one, and return its exit code."""
    parser = argparse.ArgumentParser(prog="stallhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallhouse").setLevel(logging.INFO)
    return (
        0
        if args.run(SparkSession.getActiveSession() or get_cluster_session(), args)
        else 1
    )
