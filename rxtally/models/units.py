"""Model-based imputation of missing units, using more features than drug class alone."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    expr,
    isnull,
    least,
    lit,
    log,
    rint,
    zeroifnull,
)

from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import SizedFrame, checkpoint, measure

# Effects in fitting order, each with its prior weight: the sales count at which the effect is shrunk by half.
MARKET_EFFECTS = {
    ("drug_class",): 1,
    ("drug_class", "month"): 10,
    ("region",): 5,
    ("drug_name",): 10,
}
REP, REP_HALF_BELIEVED = ("rep_name",), 3
# Logs are summed as fixed-point integers so that results do not depend on row order.
_SCALE = 10_000
# Cap on log values to keep exp() from overflowing a double.
_MAX_LOG = 709.0


@dataclass(frozen=True)
class UnitsModel:
    """An additive model of log units: a yearly trend plus class, season, region, drug and rep effects.

    Effects are fitted sequentially on the residuals of earlier ones and shrunk towards zero for groups with few
    sales. A null or unseen key has no effect. The log scale keeps large data-entry errors from dominating the fit.
    """

    intercept: int
    yearly_growth: int
    effects: tuple[tuple[Sequence[str], SizedFrame], ...] = ()

    @classmethod
    def fit(cls, sales: DataFrame) -> "UnitsModel":
        """Fit on sales with positive units in two passes: one for the market aggregates and one for the rep effects."""
        log_units = rint(log("units_sold") * _SCALE).cast("long")
        training_df = sales.where("units_sold > 0").withColumns(
            {"log_units": log_units, "sales": lit(1)}
        )
        market_columns = dict.fromkeys(name for keys in MARKET_EFFECTS for name in keys)
        totals = (F.sum(name).alias(name) for name in ("log_units", "sales"))
        cells = checkpoint(training_df.groupBy("year", *market_columns).agg(*totals))
        model = cls(*_fit_log_trend(cells))
        for keys, prior_weight in MARKET_EFFECTS.items():
            model = model._with_effect(cells, keys, prior_weight)
        return model._with_effect(training_df, REP, REP_HALF_BELIEVED)

    def predict(self, sales: DataFrame) -> DataFrame:
        """Append `predicted_units`, which is never null."""
        predicted = exp(least(col("_estimate") / _SCALE, lit(_MAX_LOG)))
        return self._with_estimate(sales).select(
            *sales.columns, predicted.alias("predicted_units")
        )

    def _with_effect(
        self, training_df: DataFrame, keys: Sequence[str], prior_weight: int
    ) -> "UnitsModel":
        effect = expr(
            f"bigint(sum(log_units - sales * _estimate) / (sum(sales) + {prior_weight})) AS _effect"
        )
        lookup = measure(
            self._with_estimate(training_df).groupBy(*keys).agg(effect).dropna()
        )
        return replace(self, effects=(*self.effects, (keys, lookup)))

    def _with_estimate(self, df: DataFrame) -> DataFrame:
        df = df.withColumn(
            "_estimate", col("year").cast("long") * self.yearly_growth + self.intercept
        )
        estimate = col("_estimate") + zeroifnull("_effect")
        for keys, lookup in self.effects:
            # Only the rep lookup table grows with the data.
            df = (
                join_lookup(df, lookup, keys)
                if keys == REP
                else df.join(lookup.for_join(), list(keys), "left")
            )
            df = df.withColumn("_estimate", estimate).drop("_effect")
        return df


def _fit_log_trend(cells: DataFrame) -> tuple[int, int]:
    """Return the least-squares intercept and slope of log units against year, using exact integer arithmetic."""
    yearly_totals = cells.groupBy("year").sum("sales", "log_units").collect()
    count = sum(sales for _, sales, _ in yearly_totals)
    total = sum(logs for _, _, logs in yearly_totals)
    year_sum = sum(year * sales for year, sales, _ in yearly_totals)
    denom = (
        count * sum(year * year * sales for year, sales, _ in yearly_totals)
        - year_sum**2
    )
    slope = (
        (count * sum(year * logs for year, _, logs in yearly_totals) - year_sum * total)
        // denom
        if denom
        else 0
    )
    return (total - slope * year_sum) // max(count, 1), slope


def predict_missing_units(sales: DataFrame) -> DataFrame:
    """Train on earlier years, then predict units for sales with null units and for the entire held-out latest year."""
    latest_year = sales.agg(F.max("year")).first()[0]
    model = UnitsModel.fit(sales.where(col("year") < latest_year))
    return model.predict(
        sales.where(isnull("units_sold") | (col("year") == latest_year))
    )
