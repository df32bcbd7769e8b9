"""Tables of daily peer ranks."""

from pyspark.sql import DataFrame, SparkSession

from navlake.sources.tables import BY_MONTH, Table


class RankTable(Table):
    """A month-partitioned table where each `<name>_pct` is `<name>_rank` divided by a peer count.

    Files store the peer count as `<name>_peers`, and percentiles are computed on read. The count is
    constant within a cross-section, whereas percentiles compress poorly and would dominate storage.
    If a file already contains percentiles, they are returned unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, BY_MONTH)
        self._ranked = [
            name.removesuffix("_pct") for name in self.columns if name.endswith("_pct")
        ]
        self._types |= {f"{name}_peers": "bigint" for name in self._ranked}

    def scan(self) -> DataFrame:
        exprs = {name: name for name in [*self.columns, *self.layout.derived]} | {
            f"{name}_pct": f"coalesce({name}_pct, try_divide({name}_rank, {name}_peers))"
            for name in self._ranked
        }
        return (
            super()
            .scan()
            .selectExpr(*(f"{sql} AS {name}" for name, sql in exprs.items()))
        )

    def _for_files(self, df: DataFrame) -> DataFrame:
        peer_count_exprs = {
            f"{name}_pct": f"bigint(rint(try_divide({name}_rank, {name}_pct))) AS {name}_peers"
            for name in self._ranked
        }
        return df.selectExpr(*(peer_count_exprs.get(name, name) for name in df.columns))
