"""The warehouse tables maintained by the daily jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from navlake.operators.metrics import POSITIVE_RATES, RETURNS, VARIANCES, Metric
from navlake.operators.series import latest_dates
from navlake.sources.inputs import SCHEMAS
from navlake.sources.rank_tables import RankTable
from navlake.sources.series_tables import NavTable, SeriesTable
from navlake.sources.tables import Layout, Table

KEY_SCHEMA = "category string, fund string, nav_date date"
PRICES_SCHEMA = f"{KEY_SCHEMA}, net_worth double, acc_worth double"

# Tables with one row per series and date, in load order.
DAILY_TABLES = (
    "nav",
    "returns",
    "variances",
    "positive_rates",
    "return_ranks",
    "variance_ranks",
)


class Warehouse:
    """The catalog, price, metric and rank tables, each stored at `<location>/<table name>`."""

    def __init__(self, spark: SparkSession, location: str):
        def make_table(name: str, schema: str, layout: Layout) -> Table:
            return Table(spark, f"{location}/{name}", schema, layout)

        def make_metric_table(name: str, metrics: Sequence[Metric]) -> SeriesTable:
            return SeriesTable(spark, f"{location}/{name}", metrics_schema(metrics))

        def make_rank_table(name: str, metrics: Sequence[Metric]) -> RankTable:
            return RankTable(spark, f"{location}/{name}", _ranks_schema(metrics))

        self.spark = spark
        self.catalog = make_table(
            "catalog", SCHEMAS["fund_list"], Layout(["fund_type"], ["fund"])
        )
        self.nav = NavTable(spark, f"{location}/nav", f"{PRICES_SCHEMA}, growth double")
        self.nav_errors = make_table(
            "nav_errors",
            "category string, fund string, file_id bigint, reason string",
            Layout(["category"], ["fund"]),
        )
        self.returns = make_metric_table("returns", RETURNS)
        self.variances = make_metric_table("variances", VARIANCES)
        self.positive_rates = make_metric_table("positive_rates", POSITIVE_RATES)
        self.return_ranks = make_rank_table("return_ranks", RETURNS)
        self.variance_ranks = make_rank_table("variance_ranks", VARIANCES)
        self.daily: dict[str, Table] = {
            name: getattr(self, name) for name in DAILY_TABLES
        }

    def lookup(
        self,
        name: str,
        *,
        category: str | None = None,
        fund: str | None = None,
        day: date | None = None,
    ) -> DataFrame:
        """Read the matching rows of a daily table, pruning partitions where the layout allows."""
        filters = {"category": category, "fund": fund, "nav_date": day}
        filters |= {"nav_year": day.year, "nav_month": day.month} if day else {}
        table = self.daily[name]
        df = table.scan()
        for column in df.columns:
            if filters.get(column) is not None:
                df = df.filter(col(column) == filters[column])
        return df.selectExpr(*table.columns)

    def latest_dates(self) -> dict[str, date]:
        """Return the latest price date per category without reading any price files."""
        return dict(latest_dates(self.nav.progress()).collect())


def metrics_schema(metrics: Sequence[Metric]) -> str:
    return ", ".join([KEY_SCHEMA, *(f"{metric.name} double" for metric in metrics)])


def _ranks_schema(metrics: Sequence[Metric]) -> str:
    rank_fields = (
        f"{metric.name}_rank bigint, {metric.name}_pct double" for metric in metrics
    )
    return ", ".join([KEY_SCHEMA, *rank_fields])
