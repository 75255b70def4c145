"""Additive logistic regression with a piecewise linear function per feature.

The functions capture non-monotonic effects, such as that of pH, and are constant beyond their
boundary knots, so spikes and fault codes cannot distort the fit. A fitted model has a few dozen
parameters and is scored with a native column expression, identical in batch and streaming.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loamwatch.functions.rules import Range
from loamwatch.workspace import read_text, write_text

Knots = Mapping[str, Sequence[float]]


def _ramp_basis(features: Column, knots: Knots) -> list[Column]:
    """Return one basis column per knot interval: the feature clamped to it and scaled to [0, 1]."""
    return [
        (Range(low, high).clamp(features[name]) - low) / (high - low)
        for name, positions in knots.items()
        for low, high in pairwise(positions)
    ]


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model with one weight per knot interval of each feature, in ``knots`` order."""

    knots: Knots
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Column,
        label: Column,
        knots: Knots,
        l2_penalty: float = 1.0,
    ) -> "AdditiveModel":
        """Fit on all ``examples``, which must have every feature and a boolean label.

        ``l2_penalty`` does not scale with the number of examples, so it only matters where data is
        sparse. Returns an intercept-only model unless both classes are present.
        """
        basis = _ramp_basis(features, knots)
        total, positives = examples.agg(F.count("*"), F.count_if(label)).first()
        if positives in (0, total):
            return cls(
                knots,
                [0.0] * len(basis),
                math.log((positives + 1) / (total - positives + 1)),
            )
        train_df = examples.select(
            array_to_vector(F.array(*basis)).alias("features"),
            label.cast("double").alias("label"),
        )
        estimator = LogisticRegression(
            regParam=l2_penalty / total, standardization=False, tol=1e-4
        )
        model = estimator.fit(train_df)
        return cls(knots, model.coefficients.toArray().tolist(), model.intercept)

    def probability(self, features: Column) -> Column:
        """Return the positive-class probability, or null if any feature is null."""
        terms = [
            ramp * weight
            for ramp, weight in zip(_ramp_basis(features, self.knots), self.weights)
        ]
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, including its feature order, as a single JSON file."""
        model_data = {
            "feature_order": list(self.knots),
            "knots": self.knots,
            "weights": self.weights,
            "intercept": self.intercept,
        }
        write_text(spark, path, json.dumps(model_data, indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AdditiveModel":
        """Load a model written by :meth:`save`."""
        model_data = json.loads(read_text(spark, path))
        knots = {
            name: model_data["knots"][name] for name in model_data["feature_order"]
        }
        return cls(knots, model_data["weights"], model_data["intercept"])
