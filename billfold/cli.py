"""Issue and extract invoice documents, build the star schema, and report from it."""

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, DateTimeException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession

from billfold.catalogue import all_queries
from billfold.jobs import build, end_to_end, extract, issue
from billfold.model import measure_query
from billfold.model.columns import UnknownNameError
from billfold.plans.star import StoredStarSchema
from billfold.reports.summary import summary_page
from billfold.session import build_session
from billfold.sources.schemas import INVOICE_DRAFTS, SchemaMismatchError, require_schema
from billfold.sources.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

# Exceptions caused by an invalid name, value or path on the command line.
_USAGE_ERRORS = (
    argparse.ArgumentTypeError,
    UnknownNameError,
    SchemaMismatchError,
    FileNotFoundError,
    AnalysisException,
    DateTimeException,
    NumberFormatException,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or save it."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("billfold").setLevel(logging.INFO)
    try:
        result = options.command(
            build_session(options.master, dict(options.conf)), options
        )
        if options.save:
            result.write.parquet(options.save)
        else:
            result.show(options.rows, truncate=60)
    except _USAGE_ERRORS as error:
        parser.error(str(error).splitlines()[0])


def _issue(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write a PDF per drafted invoice, and the issuer's records."""
    warehouse = _warehouse(spark, options)
    drafts = require_schema(
        spark.read.parquet(options.drafts), INVOICE_DRAFTS, options.drafts
    )
    issue.issue_documents(drafts, options.folder, warehouse)
    return warehouse.read(issue.METADATA_TABLE)


def _extract(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load landed PDFs into the two bronze tables."""
    return extract.load_bronze(options.source, _warehouse(spark, options))


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the silver and gold tables from the bronze ones."""
    warehouse = _warehouse(spark, options)
    headers = warehouse.read(extract.HEADERS_TABLE)
    lines = warehouse.read(extract.LINES_TABLE)
    metadata = (
        warehouse.read(issue.METADATA_TABLE)
        if warehouse.has(issue.METADATA_TABLE)
        else None
    )
    return build.build_layers(headers, lines, warehouse, metadata)


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the pipeline end to end: extract, build and report per vendor."""
    return end_to_end.run(options.source, _warehouse(spark, options), options.run_id)


def _summary(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute the summary page from the gold tables."""
    return summary_page(
        StoredStarSchema(_warehouse(spark, options)), _build_filters(options)
    )


def _ask(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Compute any measures from the gold tables, grouped and filtered."""
    star = StoredStarSchema(_warehouse(spark, options))
    query_args = (options.measures, options.by, _build_filters(options))
    return measure_query(star, *query_args, formatted=options.formatted, ordered=True)


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a named query over a directory of input tables."""
    query = all_queries()[options.name]
    if not options.output:
        return query(spark, options.data_dir)
    if "output" not in inspect.signature(query).parameters:
        raise argparse.ArgumentTypeError(
            f"{options.name} stores nothing; did you mean --save?"
        )
    return query(spark, options.data_dir, output=options.output)


def _warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    if options.database:
        return CatalogWarehouse(spark, options.database, options.format)
    return FolderWarehouse(spark, options.warehouse, options.format)


def _build_filters(options: argparse.Namespace) -> dict[str, list[str]]:
    filters = defaultdict(list)
    for column, value in options.where:
        filters[column].append(value)
    return filters


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {"action": "append", "default": [], "type": _parse_key_value}

    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common_parser.add_argument(
        "--conf", metavar="KEY=VALUE", help="a Spark setting", **key_value_kwargs
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to show"
    )
    common_parser.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new folder"
    )

    storage_parser = argparse.ArgumentParser(add_help=False)
    location_group = storage_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--warehouse", metavar="FOLDER", help="keep tables in this folder"
    )
    location_group.add_argument(
        "--database", help="keep tables in this database of a lasting catalog"
    )
    storage_parser.add_argument(
        "--format", default="parquet", help="format of the tables"
    )

    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument(
        "--where", metavar="COLUMN=VALUE", help="a value to keep", **key_value_kwargs
    )

    parser = argparse.ArgumentParser(prog="billfold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, help=command.__doc__, parents=[*parents, common_parser]
        )
        subparser.set_defaults(command=command)
        return subparser

    source_help = "folder of PDFs, or a .parquet table of files"

    issue_parser = add_command("issue", _issue, storage_parser)
    issue_parser.add_argument("drafts", help="Parquet table of drafted invoices")
    issue_parser.add_argument("folder", help="where the PDFs go")

    add_command("extract", _extract, storage_parser).add_argument(
        "source", help=source_help
    )
    add_command("build", _build, storage_parser)

    run_parser = add_command("run", _run, storage_parser)
    run_parser.add_argument("source", help=source_help)
    run_parser.add_argument(
        "--run-id", help="give the same id again to resume a stopped run"
    )

    add_command("summary", _summary, storage_parser, filter_parser)

    ask_parser = add_command("ask", _ask, storage_parser, filter_parser)
    ask_parser.add_argument(
        "measures", nargs="+", help="such as Total_Spend or Issue_Rate"
    )
    ask_parser.add_argument(
        "--by", nargs="+", default=[], help="such as Date.month_label"
    )
    ask_parser.add_argument(
        "--formatted", action="store_true", help="use the display formats"
    )

    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query)}"
        for name, query in all_queries().items()
    )
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument(
        "data_dir", help="folder that holds each input as <table>.parquet"
    )
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="where it keeps tables or a model"
    )
    return parser
