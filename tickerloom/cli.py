"""Command-line interface to list and run jobs, locate their tables, and import CSV files."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date

from tickerloom.catalog import AREAS, JOBS, Job
from tickerloom.plans.ingest.deliveries import RAW_TABLES
from tickerloom.plans.ingest.imports import import_csv, import_downloads, receive_files
from tickerloom.plans.report.pages import read_ticker_page
from tickerloom.session import build_session
from tickerloom.sources.published import TableSet
from tickerloom.sources.stored import DataDir
from tickerloom.sources.tables import SCHEMAS
from tickerloom.streaming.batches import Pace

# Option parsers keyed by the job parameter's type annotation. Other types are parsed as JSON.
_OPTION_PARSERS = {
    str | None: str,
    date: date.fromisoformat,
    Pace: lambda text: Pace(**json.loads(text)),
}


def _get_job_parameters(job: Job) -> dict[str, inspect.Parameter]:
    """Return a job's parameters, excluding the session and data directory."""
    return dict(list(inspect.signature(job).parameters.items())[2:])


def parse_job_options(job: Job, assignments: Sequence[str]) -> dict[str, object]:
    """Parse ``name=value`` strings into keyword arguments for a job."""
    params, options = _get_job_parameters(job), {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in params:
            raise SystemExit(
                f"{job.__name__} takes no '{name}'; its options: {list(params)}"
            )
        try:
            options[name] = _OPTION_PARSERS.get(params[name].annotation, json.loads)(
                text
            )
        except (TypeError, ValueError) as error:
            raise SystemExit(f"Cannot read {name}={text}: {error}") from error
    return options


def _list(_: argparse.Namespace) -> None:
    for area, jobs in AREAS.items():
        print(f"{area}:")
        for job in jobs:
            summary = inspect.getdoc(job).splitlines()[0]
            print(
                f"  {job.__name__}({', '.join(_get_job_parameters(job))})\n      {summary}"
            )


def _run(args: argparse.Namespace) -> None:
    job = JOBS[args.job]
    output_option = [f"output_root={args.output}"] if args.output else []
    options = parse_job_options(job, [*args.option, *output_option])
    data_dir = DataDir(args.data, args.stored_prices, args.stored_history)
    result_df = job(build_session(args.master), data_dir, **options)
    if args.where:
        result_df = result_df.filter(args.where)
    if args.save:
        csv_options = {"header": True, "escape": '"'} if args.format == "csv" else {}
        result_df.write.save(args.save, args.format, **csv_options)
    else:
        result_df.show(args.rows, truncate=60)


def _page(args: argparse.Namespace) -> None:
    page = read_ticker_page(
        build_session(args.master), args.output, args.ticker
    ).first()
    content = page.asDict(recursive=True) if page else {}
    print(json.dumps(content, indent=2, default=str, ensure_ascii=False))


def _tables(args: argparse.Namespace) -> None:
    tables = TableSet(build_session(args.master), args.path)
    locations = {name: tables.locations(name) for name in tables.table_names}
    print(
        json.dumps({"tables": locations, "unused": tables.unused_folders()}, indent=2)
    )


def _import(args: argparse.Namespace) -> None:
    import_csv(
        build_session(args.master), args.path, args.table, args.data, dict(args.rename)
    )


def _receive(args: argparse.Namespace) -> None:
    receive_files(
        build_session(args.master), args.path, args.dataset, args.kind, args.data
    )


def _import_downloads(args: argparse.Namespace) -> None:
    import_downloads(build_session(args.master), args.data)


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--master", help="a Spark master, if spark-submit gives none")
    common = argparse.ArgumentParser(add_help=False, parents=[session])
    common.add_argument("--data", required=True, help="the folder of the raw tables")

    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="describe all jobs").set_defaults(command=_list)

    run = commands.add_parser("run", parents=[common], help="run a job")
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--output", help="the root of the tables that the job keeps")
    run.add_argument(
        "--stored-prices", metavar="ROOT", help="read the bars kept under this root"
    )
    run.add_argument(
        "--stored-history", metavar="ROOT", help="chart the history kept under this"
    )
    run.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
    run.add_argument("--where", help="a SQL condition on the rows to show or save")
    run.add_argument(
        "--save", help="a new folder for the result, which is otherwise shown"
    )
    run.add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    run.add_argument("--rows", type=int, default=30, help="how many rows to show")
    run.set_defaults(command=_run)

    page = commands.add_parser(
        "page", parents=[session], help="print a ticker's published page"
    )
    page.add_argument("ticker")
    page.add_argument(
        "--output", required=True, help="the output root of ticker_page_lookup"
    )
    page.set_defaults(command=_page)

    tables = commands.add_parser(
        "tables", parents=[session], help="locate published tables"
    )
    tables.add_argument("path", help="such as OUTPUT/silver/prices")
    tables.set_defaults(command=_tables)

    load = commands.add_parser(
        "import", parents=[common], help="append CSV files to a raw table"
    )
    load.add_argument(
        "table", choices=[name for name in SCHEMAS if name != "source_files"]
    )
    load.add_argument("path")
    load.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("HEADER", "NAME")
    )
    load.set_defaults(command=_import)

    receive = commands.add_parser(
        "receive", parents=[common], help="record files as deliveries"
    )
    receive.add_argument("kind", choices=[*RAW_TABLES, "download"])
    receive.add_argument("path")
    receive.add_argument("--dataset", required=True, metavar="OWNER/NAME")
    receive.set_defaults(command=_receive)

    downloads = commands.add_parser(
        "import-downloads",
        parents=[common],
        help="append received price downloads to the quotes",
    )
    downloads.set_defaults(command=_import_downloads)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    args.command(args)
