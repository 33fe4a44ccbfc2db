"""Reference DuckDB SQL for the ``climatology`` queries."""

from __future__ import annotations

from meteospark.queries.shared_sql import (
    HAS_VALID_EPOCH,
    VALID_READINGS,
    HAS_VALID_TEMPERATURE,
    HAS_VALID_TIME,
    distance_km,
    number,
    rounded,
)

_DATED_ROWS = f"(SELECT *, observation_time::DATE AS day FROM wide_observations WHERE {HAS_VALID_TIME})"
_DEDUPLICATED_READINGS = f"""(
    SELECT city_id, observation_time, temperature FROM {VALID_READINGS}
    QUALIFY row_number() OVER (PARTITION BY city_id, observation_time ORDER BY ingest_seq DESC) = 1)"""
_GEOLOCATED_CITIES = "(SELECT * FROM cities WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)"


def _cities_within(radius_km: int) -> str:
    return f"""(
        SELECT a.city_id, b.city_id AS other, {distance_km("a", "b")} AS km
        FROM {_GEOLOCATED_CITIES} AS a JOIN {_GEOLOCATED_CITIES} AS b ON b.latitude BETWEEN a.latitude - 1 AND a.latitude + 1
        WHERE km <= {radius_km})"""


DAILY_CITY_SUMMARY = f"""
    WITH prevailing AS (
        SELECT city_id, day, weather_condition AS prevailing_condition
        FROM {_DATED_ROWS} WHERE weather_condition IS NOT NULL GROUP BY city_id, day, weather_condition
        QUALIFY row_number() OVER (PARTITION BY city_id, day ORDER BY count(*) DESC, weather_condition) = 1)
    SELECT city_id, day, count(*) AS readings,
        min(temperature) FILTER ({HAS_VALID_TEMPERATURE}) AS min_temperature,
        max(temperature) FILTER ({HAS_VALID_TEMPERATURE}) AS max_temperature,
        avg(temperature) FILTER ({HAS_VALID_TEMPERATURE}) AS avg_temperature,
        max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind_speed,
        count(*) FILTER (isfinite(rain) AND rain > 0) > 0 AS rainy,
        prevailing_condition
    FROM {_DATED_ROWS} LEFT JOIN prevailing USING (city_id, day) GROUP BY ALL"""

MONTHLY_COUNTRY_ROLLUP = " UNION ALL ".join(
    f"""
    SELECT '{level}' AS level, {"coalesce(country, 'unknown')" if "country" in level else "'all'"} AS country,
        {"strftime(day, '%Y-%m')" if "month" in level else "'all'"} AS month,
        count(*) AS readings, count(DISTINCT city_id) AS city_count,
        avg(temperature) FILTER ({HAS_VALID_TEMPERATURE}) AS avg_temperature,
        max(wind_speed) FILTER (isfinite(wind_speed)) AS max_wind_speed,
        count(*) FILTER (isfinite(temperature) AND temperature > 40) AS spikes,
        count(DISTINCT (city_id, day)) FILTER (isfinite(rain) AND rain > 0) AS rainy_city_days
    FROM {_DATED_ROWS} GROUP BY 1, 2, 3"""
    for level in ("country_month", "country", "month", "all")
)

DAILY_HOTTEST_CITIES = f"""
    SELECT country, day,
        (row_number() OVER (PARTITION BY country, day ORDER BY temperature DESC, ingest_seq))::INTEGER AS place,
        city_id, city_name, observation_time, temperature
    FROM (
        SELECT * FROM {_DATED_ROWS} WHERE country IS NOT NULL AND {HAS_VALID_TEMPERATURE}
        QUALIFY row_number() OVER (PARTITION BY country, day, city_id ORDER BY temperature DESC, ingest_seq) = 1)
    QUALIFY place <= 3"""

WIND_ROSE = """
    SELECT city_id, sector, count(*) AS readings, readings / sum(readings) OVER (PARTITION BY city_id) AS share,
        avg(wind_speed) AS avg_wind_speed, max(wind_speed) AS max_wind_speed
    FROM (
        SELECT *, CASE WHEN wind_speed = 0 THEN 'calm' WHEN wind_deg BETWEEN 0 AND 360
            THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][(wind_deg + 22) // 45 + 1] END AS sector
        FROM wide_observations WHERE isfinite(wind_speed) AND wind_speed >= 0)
    WHERE sector IS NOT NULL GROUP BY city_id, sector"""

SOLAR_DAY_NIGHT_TEMPERATURE = """
    SELECT city_id, day_night, count(*) AS readings, avg(temperature) - 273.15 AS avg_temperature,
        count(*) FILTER (day_night <> by_clock) AS relabelled
    FROM (
        SELECT *, if(observation_time >= sunrise AND observation_time < sunset, 'Day', 'Night') AS day_night,
            if(observation_time // 3600 % 24 BETWEEN 6 AND 18, 'Day', 'Night') AS by_clock
        FROM raw_data
        WHERE city_id IS NOT NULL AND observation_time > 0 AND isfinite(temperature) AND temperature > 0
            AND sunrise > 0 AND sunset > sunrise)
    GROUP BY city_id, day_night"""

LOCAL_HOUR_PROFILE = f"""
    SELECT city_id, hour(make_timestamp((observation_time + timezone) * 1000000))::INTEGER AS local_hour,
        count(*) AS readings,
        avg(temperature) FILTER (isfinite(temperature) AND temperature > 0) - 273.15 AS avg_temperature,
        avg(humidity) FILTER (humidity BETWEEN 0 AND 100) AS avg_humidity
    FROM raw_data WHERE city_id IS NOT NULL AND {HAS_VALID_EPOCH} AND timezone BETWEEN -64800 AND 64800 GROUP BY ALL"""

CLIPPED_AVG_TEMPERATURE = """
    WITH RECURSIVE passes(city_name, total, rounds, kept) AS (
        SELECT city_name, count(*), 0, list(temperature)
        FROM wide_observations WHERE city_name IS NOT NULL AND isfinite(temperature) GROUP BY city_name
        UNION ALL
        SELECT city_name, total, rounds + 1, remaining FROM (
            SELECT *, [t FOR t IN kept IF abs(t - mean) <= 3 * deviation + 1e-9] AS remaining
            FROM (SELECT *, list_avg(kept) AS mean, list_stddev_pop(kept) AS deviation FROM passes))
        WHERE len(remaining) < len(kept))
    SELECT city_name, len(passes.kept) AS kept, total - len(passes.kept) AS dropped, rounds,
        list_avg(passes.kept) AS avg_temperature
    FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY city_name)"""

TEMPERATURE_ANOMALIES = f"""
    SELECT ingest_seq, city_id, observation_time, temperature, median(temperature) OVER same_hour AS usual_temperature,
        {rounded("temperature - usual_temperature", 3)} AS deviation
    FROM {VALID_READINGS} WINDOW same_hour AS (PARTITION BY city_id, hour(observation_time))
    QUALIFY count(*) OVER same_hour >= 5 AND abs(deviation) > 8"""

READING_GAPS = f"""
    SELECT city_id, lag(observation_time) OVER (PARTITION BY city_id ORDER BY observation_time) AS gap_start,
        observation_time AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
    FROM (SELECT DISTINCT city_id, observation_time FROM {_DATED_ROWS})
    QUALIFY gap_end > gap_start + INTERVAL 3 HOURS"""

TEMPERATURE_JUMPS = f"""
    SELECT *, lag(observation_time) OVER earlier AS previous_time,
        lag(temperature) OVER earlier AS previous_temperature,
        {rounded("temperature - previous_temperature")} AS change
    FROM {_DEDUPLICATED_READINGS} WINDOW earlier AS (PARTITION BY city_id ORDER BY observation_time)
    QUALIFY previous_time >= observation_time - INTERVAL 2 HOURS AND abs(change) > 10"""

HOURLY_GRID = f"""
    SELECT city_id, grid_time, observation_time, temperature, humidity, {number("wind_speed")} AS wind_speed
    FROM (SELECT *, date_trunc('hour', observation_time) + to_hours(unnest(range(4))) AS grid_time FROM {VALID_READINGS})
    WHERE observation_time BETWEEN grid_time - INTERVAL 3 HOURS AND grid_time
    QUALIFY row_number() OVER (PARTITION BY city_id, grid_time ORDER BY observation_time DESC, ingest_seq DESC) = 1"""

ROLLING_TEMPERATURE = f"""
    SELECT *, count(*) OVER span AS readings_24h, avg(temperature) OVER span AS avg_24h,
        min(temperature) OVER span AS min_24h, max(temperature) OVER span AS max_24h
    FROM {_DEDUPLICATED_READINGS}
    WINDOW span AS (PARTITION BY city_id ORDER BY epoch_us(observation_time) RANGE 86399999999 PRECEDING)"""

RAIN_SPELLS = f"""
    SELECT city_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INTEGER AS days,
        max(rain) AS peak_rain
    FROM (
        SELECT *, day - (dense_rank() OVER (PARTITION BY city_id ORDER BY day))::INTEGER AS spell
        FROM {_DATED_ROWS} WHERE isfinite(rain) AND rain > 0)
    GROUP BY city_id, spell"""

NEARBY_CITY_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED {_cities_within(10)},
    reached(city_id, via) AS (
        SELECT city_id, city_id FROM cities
        UNION SELECT reached.city_id, other FROM reached JOIN links ON via = links.city_id)
    SELECT city_id, min(via) AS group_id, count(*) AS group_size FROM reached GROUP BY city_id"""

HEAT_EVENTS = f"""
    WITH RECURSIVE hot AS MATERIALIZED (
        SELECT city_id, day, max(temperature) AS peak, row_number() OVER (ORDER BY day, city_id) AS node
        FROM {_DATED_ROWS} WHERE isfinite(temperature) AND temperature > 40 GROUP BY city_id, day),
    near AS (SELECT city_id, other FROM {_cities_within(25)} UNION SELECT city_id, city_id FROM hot),
    links AS MATERIALIZED (
        SELECT a.node, b.node AS next_node
        FROM hot AS a JOIN near USING (city_id) JOIN hot AS b ON b.city_id = other AND abs(a.day - b.day) <= 1),
    reached(origin, node) AS (
        SELECT node, node FROM hot
        UNION SELECT origin, next_node FROM reached JOIN links USING (node) WHERE origin < next_node)
    SELECT min(day) AS first_day, arg_min(city_id, node) AS first_city_id, max(day) AS last_day,
        count(DISTINCT city_id) AS city_count, count(*) AS hot_days, max(peak) AS peak_temperature
    FROM hot JOIN (SELECT node, min(origin) AS event FROM reached GROUP BY node) USING (node) GROUP BY event"""

NEIGHBOUR_BIAS = f"""
    WITH nearest AS (
        SELECT * FROM {_cities_within(50)} WHERE city_id <> other
        QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY round(km, 9), other) <= 5),
    hourly AS (
        SELECT city_id, date_trunc('hour', observation_time) AS hour, avg(temperature) AS value
        FROM {VALID_READINGS} GROUP BY ALL),
    differences AS (
        SELECT own.city_id, own.value - median(theirs.value) AS difference
        FROM hourly AS own JOIN nearest USING (city_id)
        JOIN hourly AS theirs ON theirs.city_id = other AND theirs.hour = own.hour
        GROUP BY own.city_id, own.hour, own.value HAVING count(*) >= 2)
    SELECT city_id, (SELECT count(*) FROM nearest WHERE nearest.city_id = city.city_id)::INTEGER AS neighbours,
        count(difference) AS hours, avg(difference) AS bias
    FROM {_GEOLOCATED_CITIES} AS city LEFT JOIN differences USING (city_id) GROUP BY city.city_id"""

DAILY_RAINFALL = f"""
    WITH counted AS (
        SELECT city_id, observation_time AS upto, arg_max(rain, ingest_seq) AS rain
        FROM wide_observations WHERE {HAS_VALID_TIME} AND isfinite(rain) AND rain >= 0 GROUP BY ALL),
    covers AS (
        SELECT *, greatest(upto - INTERVAL 1 HOUR, lag(upto) OVER (PARTITION BY city_id ORDER BY upto)) AS since
        FROM counted),
    parts AS (
        SELECT city_id, rain, greatest(since, upto::DATE::TIMESTAMP) AS since, upto FROM covers
        UNION ALL SELECT city_id, rain, since, upto::DATE::TIMESTAMP FROM covers)
    SELECT city_id, since::DATE AS day, sum(hours) AS covered_hours, sum(rain * hours) AS rain_mm
    FROM (SELECT *, (epoch_us(upto) - epoch_us(since)) / 3.6e9 AS hours FROM parts WHERE since < upto) GROUP BY ALL"""
