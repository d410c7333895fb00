"""Clean raw sales by deduplicating rows, imputing nulls and capping outliers.

Step order affects the result: medians are computed after deduplication but before outliers are capped, and IQR fences
after imputation and rounding. Fitting these statistics is separate from applying them, so that new sales can be
repaired with historical statistics.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from rxtally.functions.numbers import clip, round_half_even
from rxtally.operators.distinct import distinct_rows
from rxtally.operators.quantiles import Distribution, Fences
from rxtally.operators.sizing import broadcast_if_small, count_rows
from rxtally.session import run_concurrently
from rxtally.sources import files

# Maps each imputed column to the grouping key for its medians.
IMPUTATION_GROUP_KEYS = {"units_sold": "drug_class", "unit_price": "drug_name"}


def compute_group_medians(distribution: Distribution) -> DataFrame:
    """Return each group's `median` as a lookup table, with a broadcast hint if it is small enough."""
    return broadcast_if_small(
        distribution.quantiles({"median": 0.5}).select(*distribution.by, "median")
    )


def fill_nulls_with_medians(
    df: DataFrame, column: str, medians: DataFrame, flag_column: str | None = None
) -> DataFrame:
    """Replace nulls in `column` with the group median, and mark imputed rows in a new `flag_column`, if given.

    Values remain null where the group key is null or the group has no median.
    """
    join_keys = [name for name in medians.columns if name != "median"]
    updates = {column: coalesce(column, "median")}
    if flag_column:
        updates[flag_column] = isnull(column) & isnotnull("median")
    return (
        df.join(medians, join_keys, "left")
        .withColumns(updates)
        .select(*dict.fromkeys([*df.columns, *updates]))
    )


def impute_group_medians(sales: DataFrame) -> DataFrame:
    """Impute missing units with the median per drug class, and missing prices with the median per drug."""
    _, max_rows_per_drug = count_rows(sales, "drug_name")
    unit_medians, price_medians = run_concurrently(
        sales.sparkSession,
        lambda: compute_group_medians(
            Distribution.of(sales, "units_sold", ["drug_class"])
        ),
        lambda: compute_group_medians(
            Distribution.scanning(sales, "unit_price", ["drug_name"], max_rows_per_drug)
        ),
    )
    imputed_df = fill_nulls_with_medians(
        sales, "units_sold", unit_medians, "units_filled"
    )
    return fill_nulls_with_medians(
        imputed_df, "unit_price", price_medians, "price_filled"
    )


def recompute_revenue(sales: DataFrame, unit_fences: Fences | None = None) -> DataFrame:
    """Round units to whole numbers and prices to 2 decimal places, then recompute revenue as their product.

    With `unit_fences`, units are clamped after rounding, so a fractional fence gives fractional units.
    """
    units = round_half_even(col("units_sold"))
    price = round_half_even(col("unit_price"), 2)
    if unit_fences is not None:
        units = clip(units, *unit_fences)
    return sales.withColumns(
        {
            "units_sold": units,
            "unit_price": price,
            "revenue": round_half_even(units * price, 2),
        }
    )


def winsorize_iqr(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> DataFrame:
    """Clamp each column to its own table-wide IQR fences without dropping any rows."""

    def winsorize_column(column: str) -> Column:
        return clip(col(column), *Fences.of(Distribution.scanning(df, column), k))

    winsorized = run_concurrently(
        df.sparkSession, *(partial(winsorize_column, column) for column in columns)
    )
    return df.withColumns(dict(zip(columns, winsorized)))


@dataclass(frozen=True)
class Repairs:
    """Fitted cleaning statistics: median units per drug class, median price per drug, and IQR fences for units."""

    unit_medians: DataFrame
    price_medians: DataFrame
    unit_fences: Fences

    @classmethod
    def learn(
        cls,
        distinct_sales: DataFrame,
        k: float = 1.5,
        max_rows_per_drug: int | None = None,
    ) -> "Repairs":
        """Fit on deduplicated sales in a few column-pruned scans. `max_rows_per_drug` is an optional upper bound."""

        def fit_unit_stats() -> tuple[DataFrame, Fences]:
            distribution = Distribution.of(distinct_sales, "units_sold", ["drug_class"])
            medians = compute_group_medians(distribution)
            # Imputing and rounding the frequency table is equivalent to doing so on the underlying rows.
            imputed_df = fill_nulls_with_medians(
                distribution.counts, "value", medians
            ).withColumn("value", round_half_even(col("value")))
            return medians, Fences.of(
                Distribution(
                    imputed_df.select("value", "weight"), (), distribution.entries
                ),
                k,
            )

        def fit_price_medians() -> DataFrame:
            return compute_group_medians(
                Distribution.scanning(
                    distinct_sales, "unit_price", ["drug_name"], max_rows_per_drug
                )
            )

        (unit_medians, fences), price_medians = run_concurrently(
            distinct_sales.sparkSession, fit_unit_stats, fit_price_medians
        )
        return cls(unit_medians, price_medians, fences)

    def apply(self, sales: DataFrame) -> DataFrame:
        """Impute and round units and prices, clamp units, and recompute revenue. Revenue itself is never capped."""
        imputed_df = fill_nulls_with_medians(
            fill_nulls_with_medians(sales, "units_sold", self.unit_medians),
            "unit_price",
            self.price_medians,
        )
        return recompute_revenue(imputed_df, self.unit_fences)

    def save(self, path: str) -> None:
        """Write the statistics to a dedicated directory. The fences are written last as a completion marker."""
        spark = self.unit_medians.sparkSession
        run_concurrently(
            spark,
            lambda: self.unit_medians.write.mode("overwrite").parquet(
                f"{path}/unit_medians"
            ),
            lambda: self.price_medians.write.mode("overwrite").parquet(
                f"{path}/price_medians"
            ),
        )
        bounds = (
            lit(bound).cast("double").alias(name)
            for name, bound in self.unit_fences._asdict().items()
        )
        spark.range(1, numPartitions=1).select(*bounds).write.mode("overwrite").parquet(
            f"{path}/unit_fences"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Repairs | None":
        """Load the statistics from `path`, or return None if they are missing or incomplete."""
        if not files.exists(spark, f"{path}/unit_fences/_SUCCESS"):
            return None
        return cls(
            spark.read.schema("drug_class string, median double").parquet(
                f"{path}/unit_medians"
            ),
            spark.read.schema("drug_name string, median double").parquet(
                f"{path}/price_medians"
            ),
            Fences(
                *spark.read.schema("lower double, upper double")
                .parquet(f"{path}/unit_fences")
                .first()
            ),
        )


class Cleaning(NamedTuple):
    """The input, intermediate results and output of a cleaning run, for comparison in audits."""

    raw: DataFrame
    distinct: DataFrame
    repairs: Repairs
    clean: DataFrame

    @classmethod
    def of(
        cls, raw: DataFrame, k: float = 1.5, columns: Sequence[str] | None = None
    ) -> "Cleaning":
        """Clean a stored table of raw sales. Statistics are fitted eagerly; the clean DataFrame stays lazy.

        If `columns` is given, keep only those columns plus drug name, drug class, units, price and revenue.
        """
        row_count, max_rows_per_drug = count_rows(raw, "drug_name")
        selected_columns = (
            raw.columns
            if columns is None
            else list(
                dict.fromkeys(
                    [*columns, *IMPUTATION_GROUP_KEYS, *IMPUTATION_GROUP_KEYS.values()]
                )
            )
        )
        distinct_sales = distinct_rows(
            raw, "sale_id", reused=True, columns=selected_columns, rows=row_count
        )
        repairs = Repairs.learn(distinct_sales, k, max_rows_per_drug)
        return cls(raw, distinct_sales, repairs, repairs.apply(distinct_sales))


def deduplicate(sales: DataFrame, reused: bool = False) -> DataFrame:
    """Drop exact duplicate rows. Rows that share a `sale_id` but differ in another column are kept."""
    return distinct_rows(sales, "sale_id", reused)


def clean_sales(raw: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop duplicates, impute missing units and prices, cap unit outliers and recompute revenue.

    Pass the additional `columns` a report needs to prune the rest from the temporary copy of a large table.
    """
    return Cleaning.of(raw, columns=columns).clean
