"""Additive models over categorical features, such as plant or hour.

Each feature value gets an effect, with rarer values shrunk more strongly towards 0. Null is treated
as its own category and unseen values contribute 0, so every row can be scored. Effects are fitted
by backfitting: each feature in turn is fitted to the residuals of the others using a grouped sum.
Effects are kept in DataFrames throughout, so features can have any cardinality.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.functions.columns import exprs
from tarebook.operators.joins import skew_aware_join
from tarebook.operators.sizing import Measured, measure, measure_parts
from tarebook.sources.tables import parameter_table

# Maps each feature name to a table of its values and their effects.
Effects = dict[str, Measured]

_BASE = "base"


@dataclass(frozen=True)
class EffectsModel:
    """An L2-regularized additive model for regression or binary classification.

    Attributes:
        traits: SQL expression for each categorical feature, keyed by feature name.
        target: SQL expression for the numeric target or binary label.
        prior: Pseudo-observations of the target that define the intercept even with no
            training data.
        shrinkage: Regularization strength, relative to a weight of 1 per row.
        is_chance: Whether the target is binary. If so, effects are on the log-odds scale.
        tolerance: Convergence threshold. Fitting stops once a pass over the features improves
            the fit by no more than this fraction of the cumulative improvement.
    """

    traits: Mapping[str, str]
    target: str
    prior: tuple[float, ...]
    shrinkage: float
    is_chance: bool = False
    tolerance: float = 0.02

    def train(self, df: DataFrame, path: str) -> None:
        """Fit the model and save it to a new directory as a `(trait, value, effect)` table."""
        aggregated = self._cases(df)
        mean = (aggregated.facts["total"] + sum(self.prior)) / (
            aggregated.facts["rows"] + len(self.prior)
        )
        intercept = math.log(mean / (1 - mean)) if self.is_chance else mean
        effects: Effects = {}
        gains: list[float] = []
        while not gains or gains[-1] > self.tolerance * sum(gains):
            for feature in self.traits:
                effects[feature] = self._refit(
                    feature, aggregated.rows, intercept, effects
                )
            gains.append(sum(table.facts["gain"] for table in effects.values()))

        effect_dfs = (
            effects[name].rows.selectExpr(f"'{name}'", "value", "effect")
            for name in effects
        )
        intercept_df = parameter_table(
            df.sparkSession, trait=[_BASE], value=[""], effect=[intercept]
        )
        reduce(DataFrame.union, effect_dfs, intercept_df).hint(
            "rebalance"
        ).write.parquet(path)

    def score(self, df: DataFrame, path: str) -> DataFrame:
        """Load the model saved at `path` and add its prediction as the `estimate` column."""
        model_df = df.sparkSession.read.parquet(path)
        effects = measure_parts(model_df, "trait", [_BASE, *self.traits])
        intercept = effects.pop(_BASE).rows.first().effect
        features_df = df.selectExpr("*", *self._values())
        return self._estimated(features_df, intercept, effects).select(
            *df.columns, "estimate"
        )

    def _values(self) -> list[str]:
        """Return SQL expressions that encode each feature as a non-null string."""
        return [
            f"concat_ws('=', '', string({sql})) AS _{name}"
            for name, sql in self.traits.items()
        ]

    def _cases(self, df: DataFrame) -> Measured:
        """Pre-aggregate rows with identical feature values, which does not affect the fit."""
        agg_exprs = exprs("count(*) AS rows", f"sum(double({self.target})) AS total")
        metrics = {
            name: F.expr(f"coalesce(sum({name}), 0)") for name in ("rows", "total")
        }
        return measure(df.groupBy(*exprs(*self._values())).agg(*agg_exprs), **metrics)

    def _estimated(
        self, df: DataFrame, intercept: float, effects: Effects
    ) -> DataFrame:
        joined_df = df
        for feature, table in effects.items():
            lookup = table.select(
                **{f"_{feature}": "value", f"_{feature}_effect": "effect"}
            )
            joined_df = skew_aware_join(
                joined_df, lookup, [f"_{feature}"], "left", keys_from=df
            )
        linear_sql = " + ".join(
            [
                f"{intercept!r}D",
                *(f"coalesce(_{feature}_effect, 0)" for feature in effects),
            ]
        )
        estimate_sql = (
            f"1 / (1 + exp(-({linear_sql})))" if self.is_chance else linear_sql
        )
        return joined_df.selectExpr("*", f"{estimate_sql} AS estimate")

    def _refit(
        self, feature: str, aggregated_df: DataFrame, intercept: float, effects: Effects
    ) -> Measured:
        """Return a feature's effects after one Newton step, with the expected `gain` in fit."""
        hessian_sql = "rows * estimate * (1 - estimate)" if self.is_chance else "rows"
        previous_effect_sql = f"max(_{feature}_effect)" if feature in effects else "0D"
        # A full step can overshoot on log odds; one clipped to [-1, 1] always improves the fit.
        step_sql = (
            "greatest(-1, least(1, pull / stiffness))"
            if self.is_chance
            else "pull / stiffness"
        )
        updated_df = (
            self._estimated(aggregated_df, intercept, effects)
            .groupBy(F.col(f"_{feature}").alias("value"))
            .agg(
                *exprs(
                    f"{previous_effect_sql} AS before",
                    f"sum(total - rows * estimate) - {self.shrinkage} * {previous_effect_sql} AS pull",
                    f"sum({hessian_sql}) + {self.shrinkage}D AS stiffness",
                )
            )
            .selectExpr(
                "value", f"before + {step_sql} AS effect", f"pull * {step_sql} AS gain"
            )
        )
        return measure(updated_df, gain=F.expr("coalesce(sum(gain), 0)"))
