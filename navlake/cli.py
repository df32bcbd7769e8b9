"""Run navlake's jobs and queries from the command line."""

import inspect
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from navlake.domain import START_DATE
from navlake.operators.catalog import get_listed_series
from navlake.operators.series import current_prices
from navlake.plans import catalog, daily, exports, metrics, nav, prices, ranks
from navlake.queries import QUERIES
from navlake.session import get_session
from navlake.sources.database import SETTINGS_PREFIX, Database
from navlake.sources.inputs import Inputs
from navlake.sources.warehouse import Warehouse
from navlake.streaming.downloads import DownloadBursts, PayloadIngest
from navlake.streaming.ranks import ReturnRanks
from navlake.streaming.updates import HourlyArrivals, LatestNav, UpdateLog

_OPTIONS = {
    "--input": {
        "required": True,
        "help": "folder of input tables, each as <name>.parquet",
    },
    "--downloads": {
        "help": "dated folders of script files, read instead of the download tables"
    },
    "--warehouse": {
        "required": True,
        "help": "folder of the catalog, NAV, metrics and ranks",
    },
    "--output": {"required": True, "help": "folder to write to"},
    "--mode": {
        "choices": ["full", "update"],
        "default": "full",
        "help": "replace or extend",
    },
    "--guard": {
        "action": BooleanOptionalAction,
        "default": True,
        "help": "never replace the catalog or a category with nothing",
    },
    "--start": {
        "type": date.fromisoformat,
        "default": START_DATE,
        "help": "keep the days after this date (default %(default)s)",
    },
}

_STREAMS = ("ingest", "bursts", "log", "latest", "hourly", "ranks")


class Commands:
    """One method per command. Each docstring is that command's help."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.args = args

    def catalog(self) -> None:
        """Load the newest catalog download, or merge it into the stored catalog."""
        job = catalog.load_catalog if self._is_full else catalog.merge_catalog
        job(
            self._warehouse,
            self._inputs.catalog_files,
            self._inputs.fund_types,
            self.args.guard,
        )

    def nav(self) -> None:
        """Load each listed fund's newest download, or append its new days."""
        job = self._guarded(nav.load_nav) if self._is_full else nav.update_nav
        stored = self._warehouse.catalog
        funds = stored.read() if stored.exists() else self._inputs.fund_list
        listed = get_listed_series(funds, self._inputs.fund_types)
        job(self._warehouse, self._inputs.nav_files, listed, self.args.start)

    def import_history(self) -> None:
        """Replace the NAV table with the current rows of the price history."""
        nav.import_history(self._warehouse, self._inputs.nav_history)

    def import_legacy(self) -> None:
        """Take over per-category Parquet tables of prices, and build their metrics and ranks."""
        daily.import_legacy(self._warehouse, self.args.tables, self.args.start)

    def metrics(self) -> None:
        """Compute returns, variances and positive rates from the NAV table, or extend them."""
        job = (
            self._guarded(metrics.load_metrics)
            if self._is_full
            else metrics.update_metrics
        )
        job(self._warehouse, start=self.args.start)

    def ranks(self) -> None:
        """Rank the stored metrics among peers, on all dates or on the pending ones."""
        job = self._guarded(ranks.load_ranks) if self._is_full else ranks.update_ranks
        job(self._warehouse)

    def run(self) -> None:
        """Run all stages in turn, as a first load or as the daily refresh."""
        inputs, start = self._inputs, self.args.start
        if self._is_full:
            self._guarded(daily.first_load)(
                self._warehouse,
                inputs.catalog_files,
                inputs.nav_files,
                inputs.fund_types,
                start,
            )
        else:
            daily.refresh(self._warehouse, inputs.nav_files, inputs.fund_types, start)

    def status(self) -> None:
        """Show how far each table reaches in each category, and why funds failed to load."""
        daily.table_summary(self._warehouse).orderBy("table_name", "category").show(100)
        self._warehouse.nav_errors.read().groupBy("reason").count().show()

    def compact(self) -> None:
        """Rewrite the price history without its superseded rows."""
        prices.compact_history(self._inputs.nav_history, self.args.output)

    def merge_feed(self) -> None:
        """Check the feed of single prices and merge it into a price table kept from the history."""
        inputs = self._inputs
        table = prices.price_table(self.spark, f"{self.args.output}/prices")
        if self._is_full:
            table.overwrite(current_prices(inputs.nav_history))
        staging, _ = prices.stage_updates(
            inputs.nav_updates, inputs.listed, self.args.output
        )
        prices.merge_updates(table, staging.read().drop("nav_date"), inputs.listed)

    def backfill(self) -> None:
        """Build the returns of all funds, or repair them for the prices loaded since a day."""
        returns = metrics.returns_table(self.spark, self.args.output)
        if self.args.since is None:
            returns.overwrite(
                metrics.all_returns(current_prices(self._inputs.nav_history))
            )
        else:
            metrics.backfill_returns(returns, self._inputs.nav_history, self.args.since)

    def export(self) -> None:
        """Write the fund list, the error lists and the daily tables under their legacy names."""
        exports.export_lists(self._warehouse, self.args.output)
        tables = {name: table.read() for name, table in self._warehouse.daily.items()}
        exports.export_files(tables, self.args.output)

    def publish(self) -> None:
        """Replace or update the legacy tables in the database set by spark.navlake.jdbc.*."""
        database = Database.from_settings(self.spark)
        if database is None:
            raise SystemExit(f"set {SETTINGS_PREFIX}url to the database to publish to")
        job = exports.publish_warehouse if self._is_full else exports.update_published
        job(self._warehouse, database)

    def stream(self) -> None:
        """Run a streaming job. It resumes from the checkpoint in its output folder."""
        spark = self.spark
        output = self.args.output
        inputs = self._inputs
        source, create = {
            "ingest": (
                "nav_files",
                lambda: PayloadIngest(spark, output, inputs.listed),
            ),
            "bursts": ("nav_files", lambda: DownloadBursts(spark, output)),
            "log": ("nav_updates", lambda: UpdateLog(spark, output, inputs.listed)),
            "latest": ("nav_updates", lambda: LatestNav(spark, output)),
            "hourly": ("nav_updates", lambda: HourlyArrivals(spark, output)),
            "ranks": (
                "nav_updates",
                lambda: ReturnRanks(spark, output, inputs.listed, inputs.nav_history),
            ),
        }[self.args.job]
        arriving = inputs.stream(source, self.args.files_per_batch)
        job = create()
        if self.args.compact:
            job.compact()
        job.start(arriving, self.args.every).awaitTermination()

    def query(self) -> None:
        """Run a query and write its result as Parquet to a new folder, or show its first rows."""
        result = QUERIES[self.args.name](self.spark, self.args.input)
        if self.args.output:
            result.write.parquet(self.args.output)
        else:
            result.show(truncate=False)

    def _guarded(self, load: Callable[..., None]) -> Callable[..., None]:
        return partial(load, guard=self.args.guard)

    @property
    def _inputs(self) -> Inputs:
        return Inputs(
            self.spark, self.args.input, getattr(self.args, "downloads", None)
        )

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.args.warehouse)

    @property
    def _is_full(self) -> bool:
        return self.args.mode == "full"


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="navlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(method: Callable[[Commands], None], *options: str) -> ArgumentParser:
        name = method.__name__.replace("_", "-")
        summary = method.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(method=method)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    stage = "--warehouse", "--mode", "--guard"
    command(Commands.run, "--input", "--downloads", *stage, "--start")
    command(Commands.catalog, "--input", "--downloads", *stage)
    command(Commands.nav, "--input", "--downloads", *stage, "--start")
    command(Commands.import_history, "--input", "--warehouse")
    command(Commands.metrics, *stage, "--start")
    command(Commands.ranks, *stage)
    command(Commands.status, "--warehouse")
    command(Commands.export, "--warehouse", "--output")
    command(Commands.publish, "--warehouse", "--mode")
    command(Commands.compact, "--input", "--output")
    command(Commands.merge_feed, "--input", "--output", "--mode")

    legacy = command(Commands.import_legacy, "--warehouse", "--start")
    legacy.add_argument(
        "--tables", required=True, help="folder of <category>_fund_data tables"
    )

    backfill = command(Commands.backfill, "--input", "--output")
    backfill.add_argument(
        "--since", type=date.fromisoformat, help="first UTC day of new loads"
    )

    stream = command(Commands.stream, "--input", "--output")
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running at an interval such as '1 minute'"
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    stream.add_argument(
        "--compact", action="store_true", help="first drop superseded rows"
    )

    query = command(Commands.query, "--input")
    query.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the queries command"
    )
    query.add_argument("--output", help="new folder for the result")

    commands.add_parser("queries", help="List the queries.").set_defaults(method=None)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.method is None:
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        try:
            args.method(Commands(get_session(), args))
        except catalog.RefusedLoad as refusal:
            raise SystemExit(f"refused, nothing was changed: {refusal}") from None
