"""Expected greenhouse conditions by season and time of day."""

import math
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loamwatch.functions import calendar
from loamwatch.functions.rules import Range

# Baseline (air, soil) temperatures in Celsius for morning, afternoon, evening and night.
BASELINE_TEMPERATURES = {
    "winter": [(18, 16), (25, 22), (20, 19), (12, 15)],
    "spring": [(25, 22), (32, 28), (28, 26), (20, 23)],
    "summer": [(30, 28), (38, 35), (35, 33), (26, 30)],
    "autumn": [(22, 20), (28, 25), (24, 23), (18, 21)],
}

# Noon light level in lux, seasonal scaling factors, and the light sensor's range.
NOON_LIGHT = 80_000.0
LIGHT_FACTORS = {"winter": 0.7, "spring": 1.0, "summer": 1.2, "autumn": 0.9}
LIGHT_LIMITS = Range(0.0, 100_000.0)

# Air humidity in percent at the reference temperature, its change per degree, and its limits.
REFERENCE_AIR_TEMP = 25.0
REFERENCE_AIR_HUMIDITY = {
    "winter": 70.0,
    "spring": 60.0,
    "summer": 50.0,
    "autumn": 65.0,
}
HUMIDITY_PER_DEGREE = -0.5
HUMIDITY_LIMITS = Range(30.0, 90.0)


def _lookup_by_season(values: Mapping[str, object], ts: Column) -> Column:
    lookup = F.array(*[F.lit(values[season]) for season in calendar.SEASONS])
    return F.get(lookup, calendar.season_index(ts))


def expected_temperatures(ts: Column) -> tuple[Column, Column]:
    """Return the baseline air and soil temperatures for a timestamp's season and day period."""
    baselines = {
        season: [list(pair) for pair in row]
        for season, row in BASELINE_TEMPERATURES.items()
    }
    pair = F.get(_lookup_by_season(baselines, ts), calendar.period_index(ts))
    return pair[0].cast("double"), pair[1].cast("double")


def expected_light(ts: Column) -> Column:
    """Model sunlight as a half sine wave over whole daytime hours. Return null at night."""
    day_length = calendar.SUNSET_HOUR - calendar.SUNRISE_HOUR
    solar_factor = F.sin((F.hour(ts) - calendar.SUNRISE_HOUR) / day_length * math.pi)
    light = solar_factor * NOON_LIGHT * _lookup_by_season(LIGHT_FACTORS, ts)
    return F.when(calendar.is_daytime(ts), LIGHT_LIMITS.clamp(light))


def expected_air_humidity(ts: Column, air_temp: Column) -> Column:
    """Return the seasonal humidity, adjusted down for warm air and up for cool air."""
    adjustment = (air_temp - REFERENCE_AIR_TEMP) * HUMIDITY_PER_DEGREE
    return HUMIDITY_LIMITS.clamp(
        _lookup_by_season(REFERENCE_AIR_HUMIDITY, ts) + adjustment
    )
