"""DuckDB reference SQL for the only ``learning`` query with an exact result."""

from __future__ import annotations

from meteospark.queries.shared_sql import VALID_READINGS

# Residualize the cosine on the sine to fit its coefficient, then subtract the cosine term to fit the sine coefficient.
DAILY_CYCLE_FIT = f"""
    WITH waves AS (
        SELECT city_id, temperature, 2 * pi() * (epoch_us(observation_time) // 1000000 % 86400) / 86400 AS angle,
            cos(angle) AS c, sin(angle) AS s
        FROM {VALID_READINGS} QUALIFY count(DISTINCT hour(observation_time)) OVER (PARTITION BY city_id) >= 12),
    separated AS (SELECT *, c - s * regr_slope(c, s) OVER (PARTITION BY city_id) AS c_alone FROM waves),
    with_cos AS (SELECT *, regr_slope(temperature, c_alone) OVER (PARTITION BY city_id) AS cos_weight FROM separated),
    with_sin AS (
        SELECT *, regr_slope(temperature - cos_weight * c, s) OVER (PARTITION BY city_id) AS sin_weight,
            temperature - cos_weight * c - sin_weight * s AS rest
        FROM with_cos)
    SELECT city_id, count(*) AS readings, avg(rest) AS level, avg(cos_weight) AS cos_weight,
        avg(sin_weight) AS sin_weight, avg(sqrt(cos_weight ** 2 + sin_weight ** 2)) AS amplitude,
        stddev_pop(rest) AS rmse
    FROM with_sin GROUP BY city_id"""
