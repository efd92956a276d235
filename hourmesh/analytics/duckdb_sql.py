"""Brute-force DuckDB reference queries used to test the reports."""

from hourmesh.config import AIR_QUALITY, WEATHER
from hourmesh.duckdb_parts import (
    AIR_HISTORY,
    AIR_STORE,
    CENTROIDS,
    KEY,
    ADJACENT_CELLS,
    WEATHER_HISTORY,
    WEATHER_STORE,
    latest_rows,
    finite,
    qualify_first_row,
    local_day,
    local_hour,
    long_history,
    nans_to_null,
)

STATE_FORECAST = f"""
SELECT cell_id, state, district, valid_time, {nans_to_null("temperature_2m")}
FROM {WEATHER_STORE} JOIN grid_master USING (cell_id)
WHERE state = 'Velmora' AND data_type = 'forecast'
"""

STATE_PREVIEW = f"""
SELECT cell_id, state, district, valid_time, data_type, {nans_to_null("temperature_2m")}
FROM {WEATHER_STORE} JOIN grid_master USING (cell_id)
WHERE state = 'Velmora' ORDER BY valid_time DESC, cell_id, data_type LIMIT 10
"""

WEATHER_AIR_JOIN = f"""
SELECT {KEY}, state, district,
       {nans_to_null("temperature_2m", "relative_humidity_2m", "wind_speed_10m")},
       {nans_to_null("boundary_layer_height", "pm2_5", "pm10", "us_aqi")}
FROM {WEATHER_STORE} JOIN {AIR_STORE} USING ({KEY}) JOIN grid_master USING (cell_id)
"""

WEATHER_AIR_CORRELATION = f"""
WITH w AS (
    UNPIVOT {WEATHER_HISTORY}
    ON temperature_2m, relative_humidity_2m, wind_speed_10m, boundary_layer_height
    INTO NAME weather_variable VALUE x),
a AS (UNPIVOT {AIR_HISTORY} ON pm2_5, pm10, ozone INTO NAME pollutant VALUE y)
SELECT state, weather_variable, pollutant, count(*) AS n_pairs,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM w JOIN a USING ({KEY}) JOIN grid_master USING (cell_id)
WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
"""

WEATHER_CODE_HOURS = f"""
SELECT *, n_hours / sum(n_hours) OVER (PARTITION BY state, local_day) AS share
FROM (SELECT state, {local_day()} AS local_day,
             CASE WHEN code = 0 THEN 'clear' WHEN code BETWEEN 1 AND 3 THEN 'partly_cloudy'
                  WHEN code IN (45, 48) THEN 'fog' WHEN code BETWEEN 51 AND 67 THEN 'drizzle_rain'
                  WHEN code BETWEEN 71 AND 77 THEN 'snow' WHEN code BETWEEN 80 AND 82 THEN 'showers'
                  WHEN code BETWEEN 95 AND 99 THEN 'thunderstorm' ELSE 'unknown' END
                 AS weather_class,
             count(*) AS n_hours
      FROM (SELECT *, round({finite("weather_code")}) AS code FROM {WEATHER_HISTORY})
      JOIN grid_master USING (cell_id) GROUP BY ALL)
"""

WIND_ROSE = f"""
SELECT state, sector, count(*) AS n_hours,
       count(*) / sum(count(*)) OVER (PARTITION BY state) AS share,
       avg(speed) AS mean_speed, max(speed) AS max_speed
FROM (SELECT cell_id, {finite("wind_speed_10m")} AS speed, wind_direction_10m::DOUBLE AS d,
             CASE WHEN speed < 1 THEN 'calm' WHEN d < 22.5 THEN 'N' WHEN d < 67.5 THEN 'NE'
                  WHEN d < 112.5 THEN 'E' WHEN d < 157.5 THEN 'SE' WHEN d < 202.5 THEN 'S'
                  WHEN d < 247.5 THEN 'SW' WHEN d < 292.5 THEN 'W' WHEN d < 337.5 THEN 'NW'
                  ELSE 'N' END AS sector
      FROM {WEATHER_HISTORY})
JOIN grid_master USING (cell_id) WHERE speed >= 0 AND d BETWEEN 0 AND 360 GROUP BY state, sector
"""

DAILY_WEATHER = f"""
SELECT cell_id, data_type, {local_day()} AS local_day, count(*) AS n_hours,
       min(t) AS temperature_min, max(t) AS temperature_max, avg(t) AS temperature_mean,
       sum({finite("precipitation")}) AS precipitation_sum,
       max({finite("wind_gusts_10m")}) AS gust_max,
       sum({finite("sunshine_duration")}) / 3600 AS sunshine_hours,
       first({local_hour()} ORDER BY t DESC, valid_time) FILTER (t IS NOT NULL) AS hottest_hour
FROM (SELECT *, {finite("temperature_2m")} AS t FROM {WEATHER_STORE}) GROUP BY ALL
"""

AREA_DAILY_ROLLUP = f"""
SELECT CASE grouping(state, district) WHEN 0 THEN 'district' WHEN 1 THEN 'state' ELSE 'country' END
           AS area_level,
       state, district, local_day, count(*) AS n_cells, avg(temperature_mean) AS temperature_mean,
       avg(precipitation_sum) AS rain_mean, max(precipitation_sum) AS rain_max
FROM ({DAILY_WEATHER}) JOIN grid_master USING (cell_id) WHERE data_type = 'historical'
GROUP BY local_day, ROLLUP (state, district)
"""

REGRID_COARSE = f"""
SELECT floor(latitude::DOUBLE * 2 + 0.5) / 2 AS lat, floor(longitude::DOUBLE * 2 + 0.5) / 2 AS lon,
       valid_time, data_type, count(*) AS n_cells,
       avg({finite("temperature_2m")}) AS temperature_mean,
       avg({finite("precipitation")}) AS precipitation_mean
FROM {WEATHER_STORE} JOIN grid_master USING (cell_id) GROUP BY ALL
"""

BEST_AVAILABLE_SERIES = f"""
SELECT {KEY}, {nans_to_null("temperature_2m", "precipitation")}, inserted_at,
       bool_or(data_type = 'forecast') OVER (PARTITION BY cell_id, valid_time) AS has_forecast
FROM {WEATHER_STORE} WHERE data_type IN ('historical', 'forecast')
{qualify_first_row("cell_id, valid_time", "data_type = 'forecast'")}
"""

_TEMPERATURES = f"""(
    SELECT cell_id, valid_time, temperature_2m::DOUBLE AS temperature FROM {WEATHER_HISTORY}
    WHERE isfinite(temperature_2m))"""

FILL_SHORT_GAPS = f"""
WITH holes AS (
    SELECT *, (epoch_us(lead(valid_time) OVER w) - epoch_us(valid_time)) / 3.6e9 AS span,
           lead(temperature) OVER w - temperature AS rise
    FROM {_TEMPERATURES} WINDOW w AS (PARTITION BY cell_id ORDER BY valid_time))
SELECT *, false AS filled FROM {_TEMPERATURES}
UNION ALL
SELECT cell_id, valid_time + to_hours(n), temperature + rise * n / span, true
FROM (SELECT *, unnest([1, 2, 3]) AS n FROM holes) WHERE n < span AND span <= 4
"""

TEMPERATURE_ANOMALIES = f"""
SELECT *, median(temperature) OVER w AS usual, temperature - usual AS anomaly,
       count(*) OVER w AS n_values
FROM {_TEMPERATURES} WINDOW w AS (PARTITION BY cell_id, {local_hour()})
QUALIFY n_values >= 5 AND abs(anomaly) >= 8
"""

_RAINFALL = f"""(
    SELECT cell_id, valid_time, epoch(valid_time) AS t, precipitation::DOUBLE AS mm
    FROM {WEATHER_HISTORY} WHERE isfinite(precipitation) AND precipitation >= 0)"""

RAIN_PEAKS = f"""
SELECT e.cell_id, window_hours, sum(r.mm) AS peak_mm, e.valid_time AS peak_end, count(*) AS n_values
FROM (SELECT *, unnest([3, 24, 72]) AS window_hours FROM {_RAINFALL}) e
JOIN {_RAINFALL} r ON r.cell_id = e.cell_id AND r.t <= e.t AND r.t > e.t - 3600 * window_hours
GROUP BY e.cell_id, window_hours, e.valid_time
{qualify_first_row("e.cell_id, window_hours", "sum(r.mm) DESC, e.valid_time")}
"""

_VERIFIED_VARIABLES = (
    "temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation"
)

FORECAST_SKILL_BY_LEAD = f"""
WITH issued AS (
    SELECT *, ({local_day()} - {local_day("inserted_at")})::INT AS lead_days
    FROM weather_loads WHERE data_type = 'forecast' AND lead_days >= 0
    {qualify_first_row("cell_id, valid_time, lead_days", "load_id DESC")})
SELECT variable_name, lead_days, count(*) AS n_pairs, avg(f::DOUBLE - t) AS bias,
       avg(abs(f::DOUBLE - t)) AS mae, sqrt(avg((f::DOUBLE - t) ** 2)) AS rmse
FROM (UNPIVOT issued ON {_VERIFIED_VARIABLES} INTO NAME variable_name VALUE f)
JOIN (UNPIVOT {WEATHER_HISTORY} ON {_VERIFIED_VARIABLES} INTO NAME variable_name VALUE t)
USING (cell_id, valid_time, variable_name)
WHERE isfinite(f) AND isfinite(t) GROUP BY ALL
"""

RAIN_FORECAST_SCORES = f"""
SELECT state, threshold_mm,
       count(*) FILTER (f > threshold_mm AND h > threshold_mm) AS hits,
       count(*) FILTER (f <= threshold_mm AND h > threshold_mm) AS misses,
       count(*) FILTER (f > threshold_mm AND h <= threshold_mm) AS false_alarms,
       count(*) FILTER (f <= threshold_mm AND h <= threshold_mm) AS both_dry,
       hits / nullif(hits + misses, 0) AS detection_rate,
       false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (SELECT cell_id, a.precipitation AS f, b.precipitation AS h,
             unnest([0, 2.5, 7.5]::DOUBLE[]) AS threshold_mm
      FROM {WEATHER_STORE} a JOIN {WEATHER_HISTORY} b USING (cell_id, valid_time)
      WHERE a.data_type = 'forecast')
JOIN grid_master USING (cell_id) WHERE isfinite(f) AND isfinite(h) GROUP BY state, threshold_mm
"""

NATIONAL_AQI = f"""
WITH scales(place, pollutant, b) AS (VALUES
    (1, 'pm2_5', [30, 60, 90, 120, 250]), (2, 'pm10', [50, 100, 250, 350, 430]),
    (3, 'nitrogen_dioxide', [40, 80, 180, 280, 400]),
    (4, 'sulphur_dioxide', [40, 80, 380, 800, 1600]), (5, 'ozone', [50, 100, 168, 208, 748]),
    (6, 'carbon_monoxide', [1000, 2000, 10000, 17000, 34000])),
hourly AS (SELECT *, {local_day()} AS local_day, {local_hour()} // 8 AS third FROM {AIR_HISTORY}),
thirds AS (
    SELECT cell_id, local_day, pollutant, third, count(*) AS n, sum(v::DOUBLE) AS total
    FROM (UNPIVOT hourly ON pm2_5, pm10, nitrogen_dioxide, sulphur_dioxide, ozone, carbon_monoxide
          INTO NAME pollutant VALUE v)
    WHERE isfinite(v) AND v >= 0 GROUP BY ALL),
daily AS (
    SELECT cell_id, local_day, pollutant,
           CASE WHEN pollutant IN ('ozone', 'carbon_monoxide') THEN max(total / n)
                ELSE sum(total) / sum(n) END AS c
    FROM thirds GROUP BY cell_id, local_day, pollutant HAVING sum(n) >= 16),
parts AS (
    SELECT *, CASE WHEN c <= b[1] THEN 50 * c / b[1]
                   WHEN c <= b[2] THEN 50 + 50 * (c - b[1]) / (b[2] - b[1])
                   WHEN c <= b[3] THEN 100 + 100 * (c - b[2]) / (b[3] - b[2])
                   WHEN c <= b[4] THEN 200 + 100 * (c - b[3]) / (b[4] - b[3])
                   ELSE 300 + 100 * (c - b[4]) / (b[5] - b[4]) END AS sub_index
    FROM daily JOIN scales USING (pollutant))
SELECT cell_id, local_day, count(place)::INT AS n_pollutants,
       CASE WHEN count(place) >= 3 AND min(place) <= 2 THEN max(sub_index) END AS aqi,
       CASE WHEN aqi IS NOT NULL THEN first(pollutant ORDER BY sub_index DESC, place) END AS driver
FROM (SELECT DISTINCT cell_id, local_day FROM hourly) LEFT JOIN parts USING (cell_id, local_day)
GROUP BY cell_id, local_day
"""

POLLUTION_EPISODES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY cell_id ORDER BY valid_time) AS n FROM {AIR_HISTORY}),
unhealthy AS (
    SELECT *, n - row_number() OVER w AS skipped,
           valid_time - to_hours(1) IS DISTINCT FROM lag(valid_time) OVER w AS jumps
    FROM numbered WHERE {finite("us_aqi")} > 150 WINDOW w AS (PARTITION BY cell_id ORDER BY n))
SELECT cell_id, min(valid_time) AS start_time, max(valid_time) AS end_time, count(*) AS n_hours,
       max(us_aqi)::DOUBLE AS peak_aqi, first(valid_time ORDER BY us_aqi DESC, n) AS peak_time,
       avg({finite("pm2_5")}) AS mean_pm2_5
FROM (SELECT *, sum(jumps::INT) OVER (PARTITION BY cell_id ORDER BY n) AS n_jumps FROM unhealthy)
GROUP BY cell_id, skipped, n_jumps HAVING n_hours >= 3
"""

# Input values for the quantiles that `pm_percentiles` estimates.
PM25_HISTORY = f"""(
    SELECT cell_id, state, district, {local_day()} AS local_day, pm2_5::DOUBLE AS pm2_5
    FROM {AIR_HISTORY} JOIN grid_master USING (cell_id) WHERE isfinite(pm2_5))"""

TOP_POLLUTED_DISTRICTS = f"""
SELECT local_day,
       (row_number() OVER (PARTITION BY local_day ORDER BY avg(pm2_5) DESC, state, district))::INT
           AS place,
       state, district, avg(pm2_5) AS mean_pm2_5, count(DISTINCT cell_id) AS n_cells
FROM {PM25_HISTORY} WHERE state IS NOT NULL AND district IS NOT NULL
GROUP BY local_day, state, district QUALIFY place <= 10
"""

POLLUTION_PATCHES = f"""
WITH RECURSIVE polluted AS MATERIALIZED (
    SELECT local_day, cell_id, avg(pm2_5) AS mean_pm2_5 FROM {PM25_HISTORY}
    GROUP BY ALL HAVING mean_pm2_5 > 60),
touching AS MATERIALIZED {ADJACENT_CELLS},
reach(local_day, cell_id, origin) AS (
    SELECT local_day, cell_id, cell_id FROM polluted
    UNION
    SELECT p.local_day, p.cell_id, origin FROM reach r JOIN touching USING (cell_id)
    JOIN polluted p ON p.cell_id = neighbour AND p.local_day = r.local_day WHERE origin < neighbour)
SELECT *, count(*) OVER (PARTITION BY local_day, patch_id) AS patch_cells
FROM (SELECT local_day, cell_id, mean_pm2_5, min(origin) AS patch_id
      FROM polluted JOIN reach USING (local_day, cell_id) GROUP BY ALL)
"""

RAIN_SYSTEMS = f"""
WITH RECURSIVE wet AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY t, cell_id) AS node
    FROM {_RAINFALL} SEMI JOIN grid_master USING (cell_id) WHERE mm >= 0.5),
links AS MATERIALIZED (
    SELECT a.node, b.node AS linked FROM wet a JOIN {ADJACENT_CELLS} USING (cell_id)
    JOIN wet b ON b.cell_id = neighbour AND b.t = a.t
    UNION ALL
    SELECT a.node, b.node FROM wet a JOIN wet b USING (cell_id) WHERE abs(a.t - b.t) = 3600),
reach(node, origin) AS (
    SELECT node, node FROM links GROUP BY node HAVING min(linked) = node
    UNION
    SELECT linked, origin FROM reach JOIN links USING (node) WHERE origin < linked)
SELECT min(valid_time) AS start_time, arg_min(cell_id, node) AS first_cell_id,
       max(valid_time) AS end_time, count(DISTINCT cell_id) AS n_cells, count(*) AS n_rows,
       sum(mm) AS total_mm, max(mm) AS peak_mm
FROM wet JOIN (SELECT node, min(origin) AS origin FROM reach GROUP BY node) USING (node)
GROUP BY origin
"""


def build_outlook_sql(weather: str, air: str) -> str:
    """Build the district outlook query. Both input relations must have an `is_fresh` column."""
    return f"""
    SELECT state, district, {local_day()} AS local_day,
           count(w.is_fresh) AS weather_rows, count(a.is_fresh) AS air_rows,
           count(*) FILTER (w.is_fresh) + count(*) FILTER (a.is_fresh) AS fresh_rows,
           count(w.is_fresh = a.is_fresh) AS paired_hours,
           min({finite("temperature_2m")}) AS temperature_min,
           max({finite("temperature_2m")}) AS temperature_max,
           avg({finite("pm2_5")}) AS pm2_5_mean, max({finite("us_aqi")}) AS aqi_max
    FROM {weather} w FULL JOIN {air} a USING ({KEY}) JOIN grid_master USING (cell_id)
    WHERE data_type = 'forecast' GROUP BY ALL"""


DISTRICT_OUTLOOK = build_outlook_sql(
    *(
        f"(SELECT *, false AS is_fresh FROM {store})"
        for store in (WEATHER_STORE, AIR_STORE)
    )
)

_WEATHER_AHEAD, _AIR_AHEAD = (
    latest_rows(s, "data_type = 'forecast'") for s in (WEATHER, AIR_QUALITY)
)
_PLACE_WEIGHTED_MEANS = ", ".join(
    f"sum(weight * {name}) / sum(weight) FILTER ({name} IS NOT NULL) AS {name}"
    for name in ("temperature_max", "precipitation_sum", "pm2_5_mean")
)

PLACE_FORECAST = f"""
WITH neighbours AS (
    SELECT line_id, p.pincode, cell_id,
           sqrt((latitude - lat) * (latitude - lat) + (longitude - lon) * (longitude - lon))
               AS away,
           1 / greatest(away, 0.001) ** 2 AS weight
    FROM {CENTROIDS} p, grid_master WHERE away <= 0.6
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY away, cell_id) <= 4),
days AS (
    SELECT cell_id, {local_day()} AS local_day, max({finite("temperature_2m")}) AS temperature_max,
           sum({finite("precipitation")}) AS precipitation_sum, avg({finite("pm2_5")}) AS pm2_5_mean
    FROM (FROM {_WEATHER_AHEAD} UNION ALL BY NAME FROM {_AIR_AHEAD}) GROUP BY ALL)
SELECT line_id, local_day, pincode, count(*)::INT AS n_cells, {_PLACE_WEIGHTED_MEANS}
FROM neighbours JOIN days USING (cell_id)
WHERE coalesce(temperature_max, precipitation_sum, pm2_5_mean) IS NOT NULL GROUP BY ALL
"""


def _daily_measures_sql(weather: str, air: str) -> str:
    hazards = [
        ("heat", weather, "max", "temperature_2m"),
        ("rain", weather, "sum", "precipitation"),
        ("dust", air, "avg", "pm2_5"),
    ]
    return " UNION ALL ".join(
        f"""SELECT state, district, cell_id, {local_day()} AS local_day, '{hazard}' AS hazard,
                   {agg_func}({finite(variable)}) AS measure
            FROM {relation} JOIN grid_master USING (cell_id)
            GROUP BY ALL HAVING count({finite(variable)}) >= 20"""
        for hazard, relation, agg_func, variable in hazards
    )


DISTRICT_WARNINGS = f"""
WITH limits AS (
    SELECT state, district, hazard, count(*) AS n_past,
           list(measure ORDER BY measure)[(95 * count(*) + 99) // 100] AS threshold
    FROM ({_daily_measures_sql(long_history(WEATHER), long_history(AIR_QUALITY))})
    WHERE local_day < DATE '2024-06-13' GROUP BY ALL)
SELECT m.state, m.district, local_day, m.hazard, count(*) AS n_cells, max(measure) AS peak_value,
       coalesce(n_past, 0) AS n_past, threshold, sum((measure > threshold)::INT)::BIGINT AS n_warned
FROM ({_daily_measures_sql(_WEATHER_AHEAD, _AIR_AHEAD)}) m
LEFT JOIN limits l ON l.hazard = m.hazard AND l.state IS NOT DISTINCT FROM m.state
                  AND l.district IS NOT DISTINCT FROM m.district
WHERE local_day >= DATE '2024-06-13' GROUP BY ALL
"""
