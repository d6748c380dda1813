"""Additive regression on categorical features of any cardinality."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from stopwise.operators.joins import join_lookup
from stopwise.session import materialize


@dataclass(frozen=True)
class GroupEffects:
    """An intercept plus one lookup table per grouping, holding each group's ``effect``."""

    intercept: float
    effects: Sequence[tuple[Sequence[str], DataFrame]] = ()

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Groups unseen in training have zero effect."""
        df = df.withColumn(output_col, lit(self.intercept))
        for keys, effects_df in self.effects:
            df = join_lookup(df, effects_df, keys)
            df = df.withColumn(output_col, col(output_col) + zeroifnull("effect")).drop(
                "effect"
            )
        return df


def fit_group_effects(
    train_df: DataFrame,
    target: Column,
    groupings: Sequence[Sequence[str]],
    centre: Callable[[Column], Column] = avg,
    prior_examples: float = 5.0,
) -> GroupEffects:
    """Fit each grouping in order, from coarse to fine, to the residuals of the previous ones.

    ``centre`` is the aggregate that minimises the loss: the mean for squared error, the median for
    absolute error. Effects are shrunk towards zero, with ``prior_examples`` as the pseudo-count.
    Unlike a one-hot linear model, this needs no coefficient vector with an entry per route or stop.
    """
    model = GroupEffects(float(train_df.agg(centre(target)).first()[0] or 0))
    for keys in groupings:
        shrinkage_factor = count("*") / (count("*") + prior_examples)
        effect = centre(target - col("fitted")) * shrinkage_factor
        effects_df = (
            model.predict(train_df, "fitted").groupBy(*keys).agg(effect.alias("effect"))
        )
        fitted_grouping = (keys, materialize(effects_df, "effects"))
        model = GroupEffects(model.intercept, [*model.effects, fitted_grouping])
    return model
