"""The four-feature anomaly model interface, and a baseline rule used without a trained model."""

from collections.abc import Callable
from functools import reduce
from operator import and_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loamwatch.functions.rules import flag
from loamwatch.schemas import LIGHT, PH, SOIL_HUMIDITY, SOIL_TEMP

# Maps feature names, in model input order, to their source columns in the cleaned readings.
FEATURES = {
    "soil_temp": SOIL_TEMP,
    "soil_hum": SOIL_HUMIDITY,
    "soil_ph": PH,
    "light_intensity_lux": LIGHT,
}

# A model maps a feature struct to an integer score.
AnomalyModel = Callable[[Column], Column]


def hot_dry_rule(features: Column) -> Column:
    """Flag soil above 35 degrees Celsius and below 40% humidity as anomalous (baseline model)."""
    return flag((features["soil_temp"] > 35) & (features["soil_hum"] < 40))


def pandas_model(predict: Callable[[pd.DataFrame], object]) -> AnomalyModel:
    """Wrap ``predict``, which maps a feature DataFrame to one integer per row, in a pandas UDF.

    It runs on Arrow batches on the executors. Missing features are passed as NaN.
    """

    @F.pandas_udf("int")
    def score(features: pd.DataFrame) -> pd.Series:
        return pd.Series(predict(features)).astype("Int32")

    return score


def feature_struct() -> Column:
    """Build the feature struct for a cleaned reading."""
    return F.struct(
        *[F.col(measure).alias(feature) for feature, measure in FEATURES.items()]
    )


def has_features() -> Column:
    """Return whether all features of a cleaned reading are non-null."""
    return reduce(and_, [F.col(measure).isNotNull() for measure in FEATURES.values()])


def with_model_score(
    readings: DataFrame, model: AnomalyModel = hot_dry_rule
) -> DataFrame:
    """Add the feature columns and the model's ``ml_anomaly_score`` to cleaned readings."""
    features = {feature: F.col(measure) for feature, measure in FEATURES.items()}
    score = model(feature_struct()).cast("int")
    return readings.withColumns(features | {"ml_anomaly_score": score})
