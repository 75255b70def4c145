"""Operator alerts for raw readings."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamwatch.functions.rules import Range
from loamwatch.schemas import AIR_TEMP, PH, SOIL_HUMIDITY, SOIL_TEMP, WATER_LEVEL


class Alert(NamedTuple):
    """An alert that is active while a measure is outside its safe range."""

    code: str
    measure: str
    safe: Range

    def is_on(self) -> Column:
        """Return whether a reading triggers the alert, or null if the measure is missing."""
        return self.safe.excludes(F.col(self.measure))


LOW_WATER_THRESHOLD = 20.0

# Operator alerts, in output order.
ALERTS = (
    Alert("soil_temp_high", SOIL_TEMP, Range(high=35.0)),
    Alert("air_temp_high", AIR_TEMP, Range(high=40.0)),
    Alert("soil_humidity_low", SOIL_HUMIDITY, Range(low=40.0)),
    Alert("water_low", WATER_LEVEL, Range(low=LOW_WATER_THRESHOLD)),
    Alert("ph_out_of_range", PH, Range(6.0, 7.5)),
)


def triggered_alert_codes(alerts: Sequence[Alert] = ALERTS) -> Column:
    """Return a possibly empty array of the alert codes a reading triggers."""
    return F.array_compact(
        F.array(*[F.when(alert.is_on(), alert.code) for alert in alerts])
    )
