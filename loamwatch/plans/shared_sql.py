"""Building blocks of the DuckDB SQL that restates each job's result.

The SQL is written in the plainest way, with no regard for scale, and shares no code with the jobs.
The tests compare the two.
"""

MEASURES = """soil_temperature_c, air_temperature_c, soil_humidity_percent, air_humidity_percent,
    soil_ph, soil_salinity_ds_m, light_intensity_lux, water_level_percent"""
MEASURE_NAMES = [name.strip() for name in MEASURES.split(",")]

READING_FIELDS = f"""timestamp_text, date_text, time_text, season, day_period, daytime, is_error,
    {MEASURES}, location"""

SEASON = """CASE WHEN month(event_ts) IN (12, 1, 2) THEN 'winter'
    WHEN month(event_ts) <= 5 THEN 'spring' WHEN month(event_ts) <= 8 THEN 'summer'
    WHEN month(event_ts) <= 11 THEN 'autumn' END"""

DAY_PERIOD = """CASE WHEN hour(event_ts) < 5 OR hour(event_ts) > 21 THEN 'night'
    WHEN hour(event_ts) <= 11 THEN 'morning' WHEN hour(event_ts) <= 17 THEN 'afternoon'
    WHEN hour(event_ts) <= 21 THEN 'evening' END"""

DAY_START = "event_ts::DATE::TIMESTAMP"

SITES = """(
    SELECT location_name AS location, location_id, crop_type, latitude, longitude
    FROM farm_locations WHERE location_name IS NOT NULL
    QUALIFY location_id = min(location_id) OVER (PARTITION BY location_name))"""

ALERT_CHECKS = """[
    {code: 'soil_temp_high', value: soil_temperature_c, is_on: soil_temperature_c > 35},
    {code: 'air_temp_high', value: air_temperature_c, is_on: air_temperature_c > 40},
    {code: 'soil_humidity_low', value: soil_humidity_percent, is_on: soil_humidity_percent < 40},
    {code: 'water_low', value: water_level_percent, is_on: water_level_percent < 20},
    {code: 'ph_out_of_range', value: soil_ph, is_on: soil_ph NOT BETWEEN 6 AND 7.5}]"""


def flag(condition: str) -> str:
    """1 where the condition holds, else 0."""
    return f"(CASE WHEN {condition} THEN 1 ELSE 0 END)"


def grade(score: str) -> str:
    """The grade of an average health score."""
    return f"""CASE WHEN round({score}, 6) >= 80 THEN 'A' WHEN round({score}, 6) >= 60 THEN 'B'
        WHEN round({score}, 6) >= 40 THEN 'C' ELSE 'D' END"""


def direction(change: str) -> str:
    """The label of a change."""
    return f"""CASE WHEN round({change}, 6) > 0.01 THEN 'up'
        WHEN round({change}, 6) < -0.01 THEN 'down' ELSE 'flat' END"""


def _round_half_even(measure: str) -> str:
    cents = f"({measure}::VARCHAR::DECIMAL(36, 20) * 100::DECIMAL(3))"
    is_odd_half = f"abs({cents} - trunc({cents})) = 0.5 AND round({cents}) % 2 <> 0"
    return f"if({is_odd_half}, trunc({cents}), round({cents})) / 100 AS {measure}"


ROUNDED_MEASURES = ", ".join(map(_round_half_even, MEASURE_NAMES))


def parse_timestamp(text: str) -> str:
    """The time that a text spells out in full, else null."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS TIMESTAMP) END"""


def json_field(name: str, sql_type: str) -> str:
    """A field of the JSON column ``doc`` if it has the JSON type for ``sql_type``, else null."""
    json_types = (
        "'DOUBLE', 'BIGINT', 'UBIGINT'" if sql_type == "DOUBLE" else f"'{sql_type}'"
    )
    return f"""CASE WHEN json_type(doc, '$.{name}') IN ({json_types})
        THEN try_cast(doc ->> '$.{name}' AS {sql_type}) END"""


DECODED_MESSAGES = f"""(
    SELECT *, {parse_timestamp("timestamp_text")} AS event_ts FROM (
        SELECT message_id, received_at, payload, doc,
            {json_field("timestamp", "VARCHAR")} AS timestamp_text,
            {json_field("date", "VARCHAR")} AS date_text,
            {json_field("time", "VARCHAR")} AS time_text,
            {json_field("season", "VARCHAR")} AS season,
            {json_field("day_period", "VARCHAR")} AS day_period,
            {json_field("daytime", "BOOLEAN")} AS daytime,
            {json_field("is_error", "BOOLEAN")} AS is_error,
            {", ".join(json_field(name, "DOUBLE") + " AS " + name for name in MEASURE_NAMES)},
            {json_field("location", "VARCHAR")} AS location
        FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc
              FROM sensor_messages)))"""

VALID_MESSAGES = f"""(
    SELECT * EXCLUDE (payload, doc) FROM {DECODED_MESSAGES} WHERE event_ts IS NOT NULL)"""

WATERMARK = f"""(
    SELECT date_trunc('millisecond', max(event_ts)) - INTERVAL 1 HOUR FROM {VALID_MESSAGES})"""


def events(readings: str) -> str:
    """Cleaned readings with ``health`` and the 0-or-1 flags that several jobs count."""
    return f"""(
    SELECT *, 100 - 12 * abs(soil_ph - 7) - 6 * soil_salinity_ds_m - 12 * dry AS health,
        {flag("soil_temperature_c > 40 OR air_temperature_c > 40")} AS hot,
        {flag("soil_temperature_c > 35 AND soil_humidity_percent < 40")} AS hot_and_dry
    FROM (
        SELECT * REPLACE (
                if(soil_temperature_c BETWEEN -10 AND 60, soil_temperature_c, NULL)
                    AS soil_temperature_c,
                if(soil_ph BETWEEN 0 AND 14, soil_ph, NULL) AS soil_ph),
            {flag("soil_humidity_percent < 30")} AS dry,
            {flag("soil_humidity_percent NOT BETWEEN 30 AND 100")} AS odd_humidity,
            {flag("is_error")} AS faulty
        FROM {readings}))"""


ARCHIVED_EVENTS = events("sensor_readings")
STREAMED_EVENTS = events(VALID_MESSAGES)


def windowed(rows: str, minutes: int, slide: int | None = None) -> str:
    """Each timed row once for every window that holds it, with the window's bounds."""
    slide = slide or minutes
    step = slide * 60_000_000
    return f"""(
    SELECT * EXCLUDE (back),
        make_timestamp((epoch_us(event_ts) // {step} - back) * {step}) AS window_start,
        window_start + INTERVAL {minutes} MINUTE AS window_end
    FROM (SELECT *, unnest(range({minutes // slide})) AS back FROM {rows})
    WHERE event_ts IS NOT NULL)"""


def z_scored(windowed_rows: str) -> str:
    """Windowed rows with their two z-scores and outlier flags."""
    z_temp, z_hum = (
        f"""CASE WHEN location IS NOT NULL AND min({value}) OVER w < max({value}) OVER w
            THEN ({value} - avg({value}) OVER w) / stddev_samp({value}) OVER w ELSE 0 END"""
        for value in ("soil_temperature_c", "soil_humidity_percent")
    )
    return f"""(
    SELECT *, {flag("abs(z_temp) > 3")} AS is_outlier_temp_z,
        {flag("abs(z_hum) > 3")} AS is_outlier_hum_z
    FROM (SELECT *, {z_temp} AS z_temp, {z_hum} AS z_hum FROM {windowed_rows}
          WINDOW w AS (PARTITION BY window_start, location)))"""


def sessions(rows: str, condition: str) -> str:
    """The sessions of more than two minutes among the rows that meet the condition."""
    return f"""(
    SELECT min(event_ts) AS session_start, max(event_ts) AS last_ts,
        max(event_ts) + INTERVAL 15 MINUTE AS session_end, location,
        avg(soil_humidity_percent) AS avg_humidity_during_dry_session,
        count(*) AS event_count_in_session,
        (epoch_us(max(event_ts)) // 1000000 - epoch_us(min(event_ts)) // 1000000) / 60
            AS session_duration_minutes,
        max(soil_temperature_c) AS max_soil_temp, max(air_temperature_c) AS max_air_temp
    FROM (
        SELECT *, sum(after_gap) OVER (PARTITION BY location ORDER BY event_ts) AS chain
        FROM (
            SELECT *, {flag("event_ts > lag(event_ts) OVER w + INTERVAL 15 MINUTE")} AS after_gap
            FROM {rows} WHERE event_ts IS NOT NULL AND {condition}
            WINDOW w AS (PARTITION BY location ORDER BY event_ts)))
    GROUP BY location, chain HAVING session_duration_minutes > 2)"""


def dry_sessions(rows: str) -> str:
    """The dry spells of events."""
    return f"""SELECT * EXCLUDE (last_ts, max_soil_temp, max_air_temp)
    FROM {sessions(rows, "dry = 1")}"""


def daily_kpis(rows: str) -> str:
    """The graded daily figures of events."""
    return f"""SELECT window_start, window_end, location, avg(health) AS avg_env_health_score_day,
        avg(dry) AS pct_time_dry, sum(hot)::BIGINT AS anomaly_count_day,
        sum(faulty)::BIGINT AS error_count_day, count(*) AS records_day,
        {grade("avg(health)")} AS farm_health_grade
    FROM {windowed(rows, 1440)} GROUP BY 1, 2, 3"""


def weekly_kpis(rows: str) -> str:
    """The weekly figures of events."""
    return f"""SELECT window_start, window_end, location, avg(health) AS avg_env_health_score_week,
        avg(dry) AS pct_time_dry_week, sum(hot)::BIGINT AS anomaly_count_week,
        count(*) AS records_week
    FROM {windowed(rows, 7 * 1440)} GROUP BY ALL"""


def reliability(rows: str) -> str:
    """The reliability of events per sliding hour."""
    return f"""SELECT *, error_count_1h / records_1h AS error_ratio_1h,
        std_soil_temp_1h / nullif(avg_soil_temp_1h + 0.0001, 0) AS variance_ratio_temp,
        100 - 200 * error_ratio_1h - 50 * variance_ratio_temp AS sensor_reliability_score
    FROM (
        SELECT window_start, window_end, location, avg(soil_temperature_c) AS avg_soil_temp_1h,
            avg(soil_humidity_percent) AS avg_soil_humidity_1h,
            avg(soil_salinity_ds_m) AS avg_salinity_1h,
            stddev_samp(soil_temperature_c) AS std_soil_temp_1h,
            sum(faulty)::BIGINT AS error_count_1h, count(*) AS records_1h
        FROM {windowed(rows, 60, 5)} GROUP BY ALL)"""


def trends(rows: str) -> str:
    """The 5-minute averages of events and their changes since the window before."""
    return f"""SELECT window_start, window_end, location, warmth AS avg_soil_temp_5m,
        coalesce(warmth - lag(warmth) OVER w, 0) AS delta_temp_5m,
        moisture AS avg_soil_humidity_5m,
        coalesce(moisture - lag(moisture) OVER w, 0) AS delta_humidity_5m,
        anomaly_temp_count_5m, error_count_5m
    FROM (
        SELECT window_start, window_end, location, avg(soil_temperature_c) AS warmth,
            avg(soil_humidity_percent) AS moisture, sum(hot)::BIGINT AS anomaly_temp_count_5m,
            sum(faulty)::BIGINT AS error_count_5m
        FROM {windowed(rows, 5, 1)} GROUP BY ALL)
    WINDOW w AS (PARTITION BY location ORDER BY window_start)"""


def anomaly_rates(windowed_rows: str, span: str) -> str:
    """The share of hot events per window and location."""
    return f"""(
    SELECT window_start, window_end, location, sum(hot)::BIGINT AS anomaly_temp_count_{span},
        count(*) AS records_{span}, sum(hot)::BIGINT / count(*) AS anomaly_rate_{span}
    FROM {windowed_rows} GROUP BY ALL)"""


def top_anomalies(windowed_rows: str, span: str) -> str:
    """Each window's five highest anomaly rates."""
    return f"""SELECT window_start, window_end,
        (row_number() OVER (PARTITION BY window_start
            ORDER BY anomaly_rate_{span} DESC, location NULLS LAST))::INT AS rank,
        * EXCLUDE (window_start, window_end)
    FROM {anomaly_rates(windowed_rows, span)} QUALIFY rank <= 5"""


LATEST_KPI_EMISSIONS = """(
    SELECT DISTINCT * EXCLUDE (batch_id),
        CASE WHEN avg_env_health_score_day >= 80 THEN 'A'
            WHEN avg_env_health_score_day >= 60 THEN 'B'
            WHEN avg_env_health_score_day >= 40 THEN 'C' ELSE 'D' END AS farm_health_grade,
        batch_id, count(DISTINCT batch_id) OVER w AS versions
    FROM kpi_emissions WINDOW w AS (PARTITION BY window_start, location)
    QUALIFY batch_id = max(batch_id) OVER w)"""
