"""Jointly fit the season, region and growth factors of a multiplicative demand model.

A sale's expected units are the product of a factor for its class and month, one for its region and one for its year.
The fit matches expected to actual unit totals at every factor level, which gives the Poisson regression estimate.

Given the region and year factors, each season factor is a ratio of sums. Spark computes those and aggregates the
expected units by each pair of season, region and year. These marginals are all that a Newton step on the region and
year factors needs, so the fit converges in a few passes regardless of how many levels there are or how weakly they
are connected. The data collected to the driver scales with the number of classes, regions and years, not sales.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    grouping,
    lit,
    sort_array,
    when,
    xxhash64,
)

from rxtally.errors import VerificationError
from rxtally.operators.sizing import checkpoint

SEASON = ("drug_class", "month")
# Maximum change to a log factor in a single step.
_LONGEST_STEP = 4.0
_MOST_PASSES = 200
# The factors are only identifiable up to scale, which makes the Newton system singular. Damping regularises it.
_DAMPING = 1e-12


class _FactorLevels(NamedTuple):
    """Region and year levels. Their log factors are stored in a single vector, regions first."""

    regions: list[str]
    years: list[int]

    @property
    def size(self) -> int:
        return len(self.regions) + len(self.years)

    def indexes(self) -> dict[str, Column]:
        region = (
            array_position(lit(self.regions).cast("array<string>"), col("region")) - 1
        )
        year = array_position(lit(self.years).cast("array<int>"), col("year")) - 1
        return {
            "region_index": region.cast("int"),
            "year_index": year.cast("int") + len(self.regions),
        }

    def normalised(self, logs: np.ndarray) -> np.ndarray:
        """Shift the log factors so that the region factors average 1 and the first year's factor is 1."""
        region_logs, year_logs = np.split(logs, [len(self.regions)])
        return np.concatenate(
            [region_logs - np.log(np.exp(region_logs).mean()), year_logs - year_logs[0]]
        )


class _Links(NamedTuple):
    """A sparse matrix of expected units in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    units: np.ndarray

    def times(self, vector: np.ndarray, size: int = 0) -> np.ndarray:
        return np.bincount(self.rows, self.units * vector[self.columns], size)

    def transposed(self) -> "_Links":
        return _Links(self.columns, self.rows, self.units)


class _FitTotals(NamedTuple):
    """Actual and expected units per level, plus expected units by (season, level) and by (region, year)."""

    actual: np.ndarray
    expected: np.ndarray
    seasons: _Links
    crossed: _Links

    @property
    def gaps(self) -> np.ndarray:
        return self.actual - self.expected

    def response(self, step: np.ndarray) -> np.ndarray:
        """Return the first-order change in expected units for `step`, allowing for the refitted season factors."""
        size = len(step)
        change = (
            self.expected * step
            + self.crossed.times(step, size)
            + self.crossed.transposed().times(step, size)
        )
        season_growth = 2 * self.seasons.times(step) / self.seasons.times(np.ones(size))
        return (
            change
            - self.seasons.transposed().times(season_growth, size)
            + _DAMPING * self.expected * step
        )

    def newton_step(self) -> np.ndarray:
        """Solve for the Newton step using conjugate gradients, preconditioned by the expected units."""
        step = np.zeros(len(self.actual))
        residual = self.gaps
        direction = residual / self.expected
        norm = initial_norm = residual @ direction
        for _ in range(20 * len(step)):
            hessian_product = self.response(direction)
            step_size = norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            norm, previous_norm = residual @ (residual / self.expected), norm
            if norm <= max(1e-12 * initial_norm, 1e-26 * self.actual.sum()):
                break
            direction = residual / self.expected + norm / previous_norm * direction
        return step / max(1.0, np.abs(step).max() / _LONGEST_STEP)


def fit_demand_factors(sales: DataFrame, tolerance: float = 1e-8) -> DataFrame:
    """Return one row with the fitted `factor` for each season, region and year. Season factors are units per sale."""
    cells = checkpoint(
        sales.where("units_sold > 0")
        .dropna(subset=["drug_class", "region"])
        .groupBy(*SEASON, "region", "year")
        .agg(count("*").alias("row_count"), F.sum("units_sold").alias("units"))
    )
    levels = _FactorLevels(
        *cells.agg(
            *(sort_array(collect_set(name)) for name in ("region", "year"))
        ).first()
    )
    cells = checkpoint(cells.withColumns(levels.indexes()))
    logs = _solve_log_factors(cells, levels, tolerance) if levels.size else np.zeros(1)

    def select_by_grouping(
        season: Column | str, region: Column | str, growth: Column | str
    ) -> Column:
        return (
            when(grouping("month") == 0, season)
            .when(grouping("region") == 0, region)
            .otherwise(growth)
        )

    return (
        _with_factors(cells, logs)
        .groupingSets([list(SEASON), ["region"], ["year"]], *SEASON, "region", "year")
        .agg(
            select_by_grouping("season", "region", "growth").alias("factor_kind"),
            F.sum("row_count").alias("row_count"),
            select_by_grouping(
                F.max("season_factor"), F.max("region_factor"), F.max("growth_factor")
            ).alias("factor"),
        )
        .select("factor_kind", *SEASON, "region", "year", "row_count", "factor")
    )


def _solve_log_factors(
    cells: DataFrame, levels: _FactorLevels, tolerance: float
) -> np.ndarray:
    """Run Newton's method until every level is within `tolerance`, halving any step that overshoots too far."""
    logs, step = np.zeros(levels.size), None
    fit = _evaluate(cells, logs)
    for _ in range(_MOST_PASSES):
        if np.abs(fit.gaps / fit.actual).max() <= tolerance:
            return levels.normalised(logs)
        step = fit.newton_step() if step is None else step / 2
        trial = _evaluate(cells, logs + step)
        if trial.gaps @ step >= -0.5 * fit.gaps @ step:
            logs, fit, step = logs + step, trial, None
    raise VerificationError(
        f"the demand factors did not reach a tolerance of {tolerance} in {_MOST_PASSES} passes"
    )


def _with_factors(cells: DataFrame, logs: np.ndarray) -> DataFrame:
    """Add the region and growth factors to each cell, plus the season factor that reproduces its season's units."""
    factors = lit(np.exp(logs))
    region = get(factors, "region_index")
    growth = get(factors, "year_index")
    window = Window.partitionBy(*SEASON)
    season_factor = F.sum("units").over(window) / F.sum(
        col("row_count") * region * growth
    ).over(window)
    return cells.withColumns(
        {
            "region_factor": region,
            "growth_factor": growth,
            "season_factor": season_factor,
        }
    )


def _evaluate(cells: DataFrame, logs: np.ndarray) -> _FitTotals:
    """Aggregate actual and expected units for the given log factors in a single pass over the cells."""
    level_columns = ["region_index", "year_index"]
    totals = (
        _with_factors(cells, logs)
        .withColumn("season", xxhash64(*SEASON))
        .groupingSets(
            [["season", level_columns[0]], ["season", level_columns[1]], level_columns],
            "season",
            *level_columns,
        )
        .agg(
            F.sum("units").alias("actual"),
            expr(
                "sum(row_count * region_factor * growth_factor * season_factor)"
            ).alias("expected"),
        )
        .withColumn("level", coalesce(*level_columns))
        .toArrow()
    )
    by_season = totals.filter(totals["season"].is_valid())
    by_region_year = totals.filter(totals["season"].is_null())
    season, level, actual, expected = (
        by_season[name].to_numpy() for name in ("season", "level", "actual", "expected")
    )
    return _FitTotals(
        np.bincount(level, actual),
        np.bincount(level, expected),
        _Links(np.unique(season, return_inverse=True)[1], level, expected),
        _Links(
            *(by_region_year[name].to_numpy() for name in (*level_columns, "expected"))
        ),
    )
