"""Score rows with a logistic regression model compiled to a single column expression."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.fields import all_finite_sql
from paylens.functions.quoting import identifier

INTERCEPT = "intercept"


@dataclass(frozen=True)
class Scorer:
    """Lightweight logistic regression scorer for batch and streaming DataFrames.

    A row is *scorable* if all its features are finite. Other rows are kept, with null scores.
    """

    intercept: float
    coefficients: Mapping[str, float]
    threshold: float = 0.5

    def __post_init__(self) -> None:
        if not self.coefficients:
            raise ValueError("A model needs a coefficient for at least one input.")
        if not all(math.isfinite(coefficient) for _, coefficient in self.terms()):
            raise ValueError("Every coefficient of a model must be a finite number.")
        if not 0 < self.threshold < 1:
            raise ValueError(
                f"A threshold lies between 0 and 1, but {self.threshold} was given."
            )

    @classmethod
    def from_pipeline(cls, pipeline: PipelineModel) -> "Scorer":
        """Build a scorer from a fitted pipeline that ends in an assembler and a classifier."""
        *_, assembler, classifier = pipeline.stages
        feature_cols = assembler.getInputCols()
        coefficients = classifier.coefficients.toArray().tolist()
        return cls(
            classifier.intercept,
            dict(zip(feature_cols, coefficients)),
            classifier.getThreshold(),
        )

    @classmethod
    def from_terms(cls, terms: Iterable[tuple[str, float]]) -> "Scorer":
        """Build a scorer from (term, coefficient) pairs. A term is a column or ``intercept``."""
        coefficients: dict[str, float] = {}
        for term, coefficient in terms:
            if term in coefficients:
                raise ValueError(f"The model has more than one coefficient for {term}.")
            coefficients[term] = float(coefficient)
        return cls(coefficients.pop(INTERCEPT, 0.0), coefficients)

    def terms(self) -> list[tuple[str, float]]:
        """Return the pairs accepted by :meth:`from_terms`, with the intercept last."""
        return [*self.coefficients.items(), (INTERCEPT, self.intercept)]

    def score(self, df: DataFrame) -> DataFrame:
        """Add dispute ``probability`` and ``prediction`` (1 if above the threshold) columns."""
        log_odds = self._log_odds()
        log_odds_threshold = math.log(self.threshold / (1 - self.threshold))
        return df.withColumns(
            {
                "probability": 1 / (1 + F.exp(-log_odds)),
                "prediction": (log_odds > log_odds_threshold).cast("int"),
            }
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return one response per scoring request, tagged with the caller-supplied ``idx``."""
        scorable = F.col("probability").isNotNull().alias("scorable")
        result = F.col("prediction").alias("result")
        return self.score(requests).select("idx", scorable, "probability", result)

    def _log_odds(self) -> Column:
        """Build the log-odds expression, which is null for rows that are not scorable.

        Very large features could overflow to both +inf and -inf, which sum to NaN. To avoid this,
        terms are divided by a power of two, which loses no precision, and the sum is scaled back.
        """
        _, exponent = math.frexp(
            sum(abs(value) for value in self.coefficients.values())
        )
        scale = 2.0 ** max(exponent, 0)
        weights = {
            identifier(name): value / scale for name, value in self.coefficients.items()
        }
        scorable = all_finite_sql(self.coefficients)
        scaled_sum = " + ".join(
            f"{weight}D * {name}" for name, weight in weights.items()
        )
        return F.expr(
            f"if({scorable}, ({scaled_sum}) * {scale}D + {self.intercept}D, NULL)"
        )
