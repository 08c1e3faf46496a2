"""Run the warehouse's jobs, reports and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from hirelake.jobs import (
    audit,
    daily,
    ingest,
    load,
    maintain,
    model,
    report,
    serve,
    validate,
)
from hirelake.plans import marts
from hirelake.plans.dashboard import SORT_ORDERS, SkillRequest
from hirelake.queries.catalog import QUERIES, STORED_QUERIES
from hirelake.session import build_session
from hirelake.settings import Thresholds
from hirelake.sources.landing import read_folder
from hirelake.sources.schemas import STORED_TABLES
from hirelake.sources.tables import read_table, stream_table
from hirelake.sources.taxonomy import starter_taxonomy
from hirelake.sources.warehouse import MissingTableError, Warehouse
from hirelake.streaming.ingest import ingest_folder, ingest_landing

Arguments = argparse.Namespace

# How the text of an option becomes a query's parameter, by the parameter's annotation.
_CONVERTERS = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Exit codes: 0 for success, 1 for a failed test or audit, 2 for a mistake in the call."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "json_dir" in args and not (args.json_dir or args.data_dir):
        parser.error("name the landed files with --json-dir or --data-dir")
    if "query" in args and not args.data_dir:
        if not (getattr(args, "warehouse_dir", None) and args.query in STORED_QUERIES):
            parser.error("name the source tables with --data-dir")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("hirelake").setLevel(logging.INFO)
    spark = build_session(args.master)
    spark.sparkContext.setLogLevel("ERROR")
    try:
        return args.run(spark, args) or 0
    except (FileNotFoundError, MissingTableError) as error:
        parser.exit(2, f"{parser.prog}: error: {error}\n")


def _validate(spark: SparkSession, args: Arguments) -> None:
    """Quarantine the invalid records of landed files; report the pass rates and the reasons."""
    done = validate.validate(_read_landed_files(spark, args), args.quarantine_dir)
    _show(done.reports, args)
    _show(done.reasons.orderBy(["records", "reason"], ascending=[False, True]), args)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load landed files into staging."""
    files = _read_landed_files(spark, args)
    taxonomy = _load_taxonomy(spark, args)
    _show(
        ingest.ingest(
            _open_warehouse(spark, args),
            files,
            taxonomy,
            args.batch_id,
            _pull_params(args),
        ),
        args,
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Load landed files into staging as they arrive."""
    warehouse = _open_warehouse(spark, args)
    taxonomy = _load_taxonomy(spark, args)
    if args.json_dir:
        stream = ingest_folder(warehouse, args.json_dir, taxonomy, args.every)
    else:
        files = stream_table(spark, args.data_dir, "landed_files")
        stream = ingest_landing(warehouse, files, taxonomy, args.every)
    stream.awaitTermination()


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Stage the queued records and apply the run messages that stopped runs left waiting."""
    warehouse = _open_warehouse(spark, args)
    load.load_queue(warehouse, read_table(spark, args.data_dir, "load_queue"))
    load.apply_run_events(warehouse, read_table(spark, args.data_dir, "run_events"))


def _build(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema from staging."""
    model.build_star_schema(_open_warehouse(spark, args), _load_taxonomy(spark, args))


def _test(spark: SparkSession, args: Arguments) -> int:
    """Run the declared tests on the star schema and its sources."""
    tests = model.run_schema_tests(_open_warehouse(spark, args))
    _show(tests.outcomes.orderBy("status", "model", "column_name", "test"), args)
    return int(tests.failed > 0)


def _audit(spark: SparkSession, args: Arguments) -> int:
    """Run the quality checks, and log their results and an alert."""
    done = audit.audit(
        _open_warehouse(spark, args), args.run_id, args.as_of, **_audit_options(args)
    )
    _show_audit(done, args)
    return done.exit_code


def _daily(spark: SparkSession, args: Arguments) -> int:
    """Ingest, rebuild, test and audit."""
    inputs = (
        _open_warehouse(spark, args),
        _read_landed_files(spark, args),
        _load_taxonomy(spark, args),
    )
    done = daily.refresh(
        *inputs, _pull_params(args), args.merge_since, **_audit_options(args)
    )
    if done.audit:
        _show_audit(done.audit, args)
    return done.exit_code


def _report(spark: SparkSession, args: Arguments) -> None:
    """Give market reports from the stored star schema."""
    stored = model.read_marts(Warehouse(spark, args.warehouse_dir))
    postings = marts.denormalize_postings(stored)
    categories = marts.get_skill_categories(stored["dim_skill"])
    names = tuple(report.REPORTS) if args.name == "all" else (args.name,)
    _write_or_show(report.run_reports(postings, categories, names), args)


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Give the dashboard's panels and a search of skills from the stored star schema."""
    names = serve.PANELS if args.panel == "all" else (args.panel,)
    request = SkillRequest(args.category, args.search, args.sort)
    limits = serve.Limits(args.pairs, args.companies, args.cities)
    warehouse = Warehouse(spark, args.warehouse_dir)
    _write_or_show(
        serve.build_panels(warehouse, names, request, limits, args.as_of), args
    )


def _health(spark: SparkSession, args: Arguments) -> None:
    """Show the latest runs, checks and anomalies, the tables' sizes and why records failed."""
    _write_or_show(
        serve.build_health_report(Warehouse(spark, args.warehouse_dir)), args
    )


def _maintain(spark: SparkSession, args: Arguments) -> None:
    """Compact staging and both facts, or one of them, and store the statistics of their columns."""
    names = (args.table,) if args.table else maintain.MAINTAINED_TABLES
    _show(maintain.compact_and_analyze(_open_warehouse(spark, args), names), args)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite a table in one piece, and list the folders that it no longer needs."""
    table = _open_warehouse(spark, args).table(args.table)
    table.compact()
    print(*table.obsolete_folders(), sep="\n")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a Spark SQL statement over the stored star schema and the staging views."""
    model.register_views(_open_warehouse(spark, args))
    _show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    query = QUERIES[args.query]
    rows = query(
        spark,
        args.data_dir,
        **{name: getattr(args, name) for name in _query_parameters(query)},
    )
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows, args)


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse.at(spark, args.warehouse_dir, args.data_dir)


def _read_landed_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.json_dir:
        return read_folder(spark, args.json_dir, getattr(args, "batch_id", None))
    return read_table(spark, args.data_dir, "landed_files")


def _load_taxonomy(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.data_dir:
        return read_table(spark, args.data_dir, "skill_taxonomy")
    return starter_taxonomy(spark)


def _pull_params(args: Arguments) -> ingest.Pull:
    return ingest.Pull(args.country_code, args.page_number)


def _audit_options(args: Arguments) -> dict:
    thresholds = Thresholds(
        **{f.name: getattr(args, f.name) for f in fields(Thresholds)}
    )
    return dict(
        fail_on_warning=args.fail_on_warning,
        thresholds=thresholds,
        channels=args.channel,
    )


def _show(rows: DataFrame, args: Arguments) -> None:
    rows.show(args.rows, truncate=80)


def _write_or_show(results: dict[str, DataFrame], args: Arguments) -> None:
    for name, rows in results.items():
        if args.output:
            rows.write.parquet(f"{args.output}/{name}")
        else:
            print(name)
            _show(rows.orderBy("rank") if "rank" in rows.columns else rows, args)


def _show_audit(done: audit.Audit, args: Arguments) -> None:
    _show(done.results.select("check_name", "status", "details"), args)


def _query_parameters(query: Callable) -> dict[str, inspect.Parameter]:
    """The parameters of a query that can be given as text."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {p.name: p for p in parameters if p.annotation in _CONVERTERS}


def _help_kwargs(function: Callable) -> dict[str, str]:
    text = inspect.getdoc(function)
    return {"help": text.partition("\n")[0], "description": text}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hirelake", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names one"
    )
    parser.add_argument("--rows", type=int, default=40, help="how many rows to print")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, warehouse=True, files=False, needs_data=False):
        sub = commands.add_parser(
            run.__name__.strip("_").replace("_", "-"), **_help_kwargs(run)
        )
        sub.set_defaults(run=run)
        sub.add_argument(
            "--data-dir", required=needs_data, help="folder of Parquet source tables"
        )
        if warehouse:
            sub.add_argument(
                "--warehouse-dir", required=True, help="root folder of the warehouse"
            )
        if files:
            sub.add_argument(
                "--json-dir", help="a landed JSON file, or a folder of them"
            )
        return sub

    command(_validate, warehouse=False, files=True).add_argument(
        "--quarantine-dir", required=True
    )
    ingesting = command(_ingest, files=True)
    ingesting.add_argument(
        "--batch-id", help="the one batch to load; all of --json-dir becomes it"
    )
    watching = command(_watch, files=True)
    watching.add_argument(
        "--every", help="such as '5 minutes'; without it, stop when up to date"
    )
    command(_catch_up, needs_data=True)
    command(_build)
    command(_test)
    auditing = command(_audit)
    auditing.add_argument("--run-id", help="the run to audit; by default the latest")
    auditing.add_argument("--as-of", type=datetime.fromisoformat, help="by default now")
    refreshing = command(_daily, files=True)
    refreshing.add_argument(
        "--merge-since",
        type=datetime.fromisoformat,
        help="merge newer rows instead of rebuilding",
    )
    for sub in (ingesting, refreshing):
        sub.add_argument(
            "--country-code", help="the country that was pulled, for the run log"
        )
        sub.add_argument(
            "--page-number", type=int, help="the page that was pulled, likewise"
        )
    for sub in (auditing, refreshing):
        sub.add_argument("--fail-on-warning", action="store_true")
        sub.add_argument(
            "--channel", action="append", default=[], help="also log alerts for it"
        )
        for limit in fields(Thresholds):
            sub.add_argument(
                _to_cli_flag(limit.name),
                type=limit.type,
                default=limit.default,
                metavar="N",
            )
    reporting = command(_report)
    reporting.add_argument(
        "name", nargs="?", default="all", choices=["all", *report.REPORTS]
    )
    serving = command(_dashboard)
    serving.add_argument(
        "panel", nargs="?", default="all", choices=["all", *serve.PANELS]
    )
    serving.add_argument("--as-of", type=datetime.fromisoformat, help="by default now")
    serving.add_argument(
        "--category", default="all", help="search only skills of this category"
    )
    serving.add_argument(
        "--search", default="", help="search only skills that hold this text"
    )
    serving.add_argument("--sort", default="demand-desc", choices=SORT_ORDERS)
    for panel, rows in serve.Limits()._asdict().items():
        serving.add_argument(
            _to_cli_flag(panel), type=int, default=rows, metavar="ROWS"
        )
    for sub in (reporting, serving, command(_health)):
        sub.add_argument(
            "--output", help="a new folder to write to instead of printing"
        )
    command(_maintain).add_argument(
        "table", nargs="?", choices=maintain.MAINTAINED_TABLES
    )
    command(_compact).add_argument("table", choices=STORED_TABLES)
    command(_sql).add_argument("statement")

    querying = commands.add_parser(
        "query", help="Run any query on source tables or a warehouse."
    )
    queries = querying.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        sub = queries.add_parser(name, **_help_kwargs(query))
        sub.set_defaults(run=_query)
        sub.add_argument("--data-dir", help="folder of Parquet source tables")
        sub.add_argument(
            "--output", help="a new folder to write to instead of printing"
        )
        for option in _query_parameters(query).values():
            converter = _CONVERTERS[option.annotation]
            sub.add_argument(
                _to_cli_flag(option.name), type=converter, default=option.default
            )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
