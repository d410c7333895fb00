"""Running totals maintained incrementally as sales are inserted, updated and voided."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from rxtally.functions.bands import achievement_columns
from rxtally.functions.money import cast_to_doubles, money_sum_or_zero
from rxtally.operators.sizing import checkpoint
from rxtally.schema import FEED_SCHEMA, create_empty_df
from rxtally.sources.commit_table import CommitTable
from rxtally.streaming import runner
from rxtally.streaming.changes import (
    CHAINED_AGGREGATION_SETTINGS,
    build_signed_changelog,
)


class RollupSpec(NamedTuple):
    """Rollup definition: grouping `keys`, a mapping of output name to summed column, and any derived columns."""

    keys: Sequence[str]
    amounts: Mapping[str, str]
    derived: Callable[[], dict[str, Column]] = dict


MONTHLY_REVENUE_ROLLUP = RollupSpec(
    ["year", "month", "region"], {"monthly_revenue": "revenue"}
)
REP_STATUS_ROLLUP = RollupSpec(
    ["rep_name", "region"],
    {"actual_revenue": "revenue", "target_revenue": "target_revenue"},
    lambda: achievement_columns("actual_revenue", "target_revenue"),
)


def add_stored_totals(
    table: CommitTable, deltas_df: DataFrame, batch_id: int
) -> DataFrame:
    """For each key in `deltas_df`, add its deltas to the totals stored in `table` before this micro-batch."""
    deltas_df = checkpoint(deltas_df)
    measure_cols = [name for name in deltas_df.columns if name not in table.key]
    stored_df = table.read(before=batch_id, keys=deltas_df.select(*table.key)).select(
        *deltas_df.columns
    )
    sum_exprs = (
        F.sum(name).cast(table.schema[name].dataType).alias(name)
        for name in measure_cols
    )
    return stored_df.union(deltas_df).groupBy(*table.key).agg(*sum_exprs)


class RunningTotalsJob:
    """Maintains the `totals` table: the current `transactions` count and summed amounts for each group.

    Streaming aggregations do not support retractions, but a corrected sale must be removed from its previous group.
    The state store therefore tracks each sale's latest contribution, and each micro-batch adds the new versions and
    subtracts the superseded ones. A batch touches only the state of its own sales and the pages holding their totals,
    and never rescans the history.
    """

    def __init__(self, spark: SparkSession, base_dir: str, rollup: RollupSpec):
        self.folder = base_dir
        self.rollup = rollup
        totals_df = self._net_change(
            create_empty_df(spark, FEED_SCHEMA).withColumn("sign", lit(1))
        ).withColumns(rollup.derived())
        self.totals = CommitTable(
            spark,
            f"{base_dir}/totals",
            totals_df.schema,
            key=rollup.keys,
            sorted_by_key=True,
        )

    def start(self, feed_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the streaming query that consumes feed messages."""
        changelog_df = build_signed_changelog(
            feed_df, [*self.rollup.keys, *self.rollup.amounts.values()]
        )
        return runner.start(
            changelog_df,
            f"{self.folder}/checkpoint",
            self.apply_batch,
            every,
            CHAINED_AGGREGATION_SETTINGS,
        )

    def read(self) -> DataFrame:
        """Return the current totals with amounts cast to double."""
        return self.totals.read().withColumns(cast_to_doubles(*self.rollup.amounts))

    def apply_batch(self, changelog_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the totals committed before it, so that replays are idempotent."""
        totals_df = add_stored_totals(
            self.totals, self._net_change(changelog_df), batch_id
        )
        self.totals.commit(
            totals_df.withColumns(self.rollup.derived()),
            batch_id,
            col("transactions") == 0,
        )

    def _net_change(self, changelog_df: DataFrame) -> DataFrame:
        sum_exprs = (
            money_sum_or_zero(col(amount_col) * col("sign")).alias(name)
            for name, amount_col in self.rollup.amounts.items()
        )
        return changelog_df.groupBy(*self.rollup.keys).agg(
            F.sum("sign").alias("transactions"), *sum_exprs
        )
