"""An additive regression model of group effects, such as one per line and one per hour of the day.

Effects are stored as DataFrames, fitted by aggregation and applied by joins. Unlike a single coefficient vector,
this scales to a parameter for every station and hour in a network of any size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.scratch import materialize


@dataclass(frozen=True)
class Term:
    """One effect per value of the non-null ``keys``, optionally with a slope on a column of about unit scale.

    Effects are shrunk towards zero as if each group had ``shrinkage`` additional rows with zero residual.
    """

    keys: Sequence[str]
    shrinkage: float
    slope_on: str | None = None

    def fit(self, df: DataFrame, residual_col: str) -> DataFrame:
        x = F.col(self.slope_on) if self.slope_on else F.lit(0.0)
        count = F.count("*")
        slope = F.try_divide(
            count * F.covar_pop(x, residual_col), count * F.var_pop(x) + self.shrinkage
        )
        return df.groupBy(*self.keys).agg(
            (F.sum(residual_col) / (count + self.shrinkage)).alias("_level"),
            F.avg(x).alias("_centre"),
            F.coalesce(slope, F.lit(0.0)).alias("_slope"),
        )

    def add_to(
        self, df: DataFrame, prediction_col: str, effects: DataFrame
    ) -> DataFrame:
        """Add each row's group effect to ``prediction_col``. Groups not seen in training contribute zero."""
        effect = F.col("_level")
        if self.slope_on:
            effect += F.col("_slope") * (F.col(self.slope_on) - F.col("_centre"))
        joined = df.join(effects, list(self.keys), "left")
        return joined.withColumn(
            prediction_col, F.col(prediction_col) + F.coalesce(effect, F.lit(0.0))
        ).select(*df.columns)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    effects: Sequence[tuple[Term, DataFrame]]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        target_col: str,
        terms: Sequence[Term],
        intercept: float = 0.0,
    ) -> "AdditiveModel":
        """Fit the terms sequentially, each to the residuals of the previous ones. List coarse-grained terms first."""
        model = cls(intercept, [])
        for term in terms:
            residuals = model.predict(df, "_fitted").withColumn(
                "_residual", F.col(target_col) - F.col("_fitted")
            )
            model = cls(
                intercept,
                [*model.effects, (term, materialize(term.fit(residuals, "_residual")))],
            )
        return model

    def predict(self, df: DataFrame, prediction_col: str) -> DataFrame:
        """Return ``df`` with the predictions in ``prediction_col``."""
        df = df.withColumn(prediction_col, F.lit(float(self.intercept)))
        for term, effects in self.effects:
            df = term.add_to(df, prediction_col, effects)
        return df
