"""The audits as DuckDB SQL, for the tests."""

from hourmesh.config import WEATHER
from hourmesh.duckdb_parts import (
    AIR_STORE,
    KEY,
    latest_rows,
    finite,
    local_day,
    long_history,
    no_nan,
    per_source,
)
from hourmesh.functions.air_index import US_SUB_INDICES

_DELIVERED = per_source(
    lambda s: f"SELECT load_id, {KEY}, insertion_id FROM {s.loads_table}"
)
_STORED = per_source(lambda s: f"SELECT {KEY}, src_lat, src_lon FROM {latest_rows(s)}")

ORPHAN_CELLS = f"""
SELECT source, cell_id, count(DISTINCT (valid_time, data_type)) AS n_keys,
       count(DISTINCT load_id) AS n_loads,
       min(valid_time) AS first_time, max(valid_time) AS last_time
FROM ({_DELIVERED}) ANTI JOIN grid_master USING (cell_id) GROUP BY ALL
"""

DUPLICATE_KEYS = per_source(lambda source: f"""
    SELECT {KEY}, count(*) AS n_rows, count(DISTINCT load_id) AS n_loads,
           count(DISTINCT ({", ".join(map(no_nan, source.variables))})) AS n_versions
    FROM {source.loads_table} GROUP BY ALL HAVING n_rows > 1""")

HISTORY_GAPS = per_source(lambda source: f"""
    WITH expected AS (
        SELECT cell_id, n, TIMESTAMPTZ '2024-05-25 00:00:00+05:30' + to_hours(n) AS valid_time
        FROM (SELECT cell_id, unnest(range(360)) AS n FROM grid_master)),
    missing AS (
        SELECT *, n - row_number() OVER (PARTITION BY cell_id ORDER BY n) AS gap
        FROM expected ANTI JOIN (FROM {source.loads_table} WHERE data_type = 'historical')
        USING (cell_id, valid_time))
    SELECT cell_id, min(valid_time) AS gap_start, max(valid_time) AS gap_end, count(*) AS n_hours
    FROM missing GROUP BY cell_id, gap""")

# The true counts, which the query estimates.
EXACT_COVERAGE = f"""
SELECT source, {local_day()} AS local_day, count(*) AS n_rows, count(DISTINCT cell_id) AS cells,
       count(DISTINCT (cell_id, valid_time)) AS cell_hours
FROM ({_DELIVERED}) GROUP BY GROUPING SETS ((source, local_day), (source))
"""

MOST_REFETCHED_CELLS = f"""
SELECT source, cell_id, count(*) AS approx_rows,
       (sum(count(*)) OVER (PARTITION BY source))::BIGINT AS total_rows
FROM ({_DELIVERED}) GROUP BY source, cell_id QUALIFY approx_rows * 100 >= total_rows
"""

_ROW_COUNTS = per_source(lambda source: f"""
    SELECT data_type, count(*) AS n_rows, count(DISTINCT cell_id) AS n_cells,
           min(valid_time) AS first_time, max(valid_time) AS last_time
    FROM {latest_rows(source)} GROUP BY ROLLUP (data_type)""")

STORE_ROW_COUNTS = f"""
SELECT * RENAME (source AS table_name) FROM ({_ROW_COUNTS})
UNION ALL
SELECT 'grid_master', NULL, count(*), count(DISTINCT cell_id), NULL, NULL FROM grid_master
"""

AQI_HEADLINE_CHECK = f"""
SELECT data_type,
       CASE WHEN expected IS NULL THEN 'none'
            ELSE {list(US_SUB_INDICES)}[list_position(parts, expected)] END AS driver,
       count(*) AS n_rows, count(headline - expected) AS n_compared,
       count(*) FILTER (headline > expected) AS n_above,
       count(*) FILTER (headline < expected) AS n_below, max(abs(headline - expected)) AS max_gap
FROM (SELECT data_type, {finite("us_aqi")} AS headline,
             [{", ".join(map(finite, US_SUB_INDICES))}] AS parts, list_max(parts) AS expected
      FROM {AIR_STORE})
GROUP BY ALL
"""

VARIABLE_PROFILE = per_source(lambda source: f"""
    SELECT data_type, variable_name, count(*) - count(v) AS n_null,
           count(v) - count({no_nan("v")}) AS n_nan, count(*) FILTER (isinf(v)) AS n_infinite,
           count(x) AS n_finite, min(x) AS min_value, max(x) AS max_value, avg(x) AS mean_value,
           stddev_pop(x) AS stddev_value, count(x) = 0 AS is_empty
    FROM (SELECT *, {finite("v")} AS x
          FROM (SELECT data_type, unnest({list(source.variables)}) AS variable_name,
                       unnest([{", ".join(source.variables)}]) AS v
                FROM {latest_rows(source)}))
    GROUP BY ALL""")

SOURCE_SNAP_OFFSETS = f"""
SELECT source, cell_id, count(*) AS n_rows, count(DISTINCT (src_lat, src_lon)) AS n_points,
       min(km) AS min_km, max(km) AS max_km, count(*) FILTER (km > 16) AS n_far
FROM (SELECT *, 2 * 6371 * asin(sqrt(
                    sin(radians({finite("src_lat")} - latitude) / 2) ** 2
                    + cos(radians({finite("src_lat")})) * cos(radians(latitude::DOUBLE))
                      * sin(radians({finite("src_lon")} - longitude) / 2) ** 2)) AS km
      FROM ({_STORED}) JOIN grid_master USING (cell_id))
WHERE km IS NOT NULL GROUP BY ALL
"""

HISTORY_REVISIONS = per_source(lambda source: f"""
    SELECT {local_day()} AS local_day, count(*) AS n_pairs, count(*) FILTER (a <> b) AS n_changed,
           count(b) FILTER (a IS NULL) AS n_gained, count(a) FILTER (b IS NULL) AS n_lost,
           avg(abs(a - b)) FILTER (a <> b) AS mean_change,
           max(abs(a - b)) FILTER (a <> b) AS max_change
    FROM (SELECT valid_time, lag(b) OVER w AS a, b
          FROM (SELECT DISTINCT cell_id, valid_time, load_id,
                       {finite("temperature_2m" if source is WEATHER else "pm2_5")} AS b
                FROM {source.loads_table} WHERE data_type = 'historical')
          WINDOW w AS (PARTITION BY cell_id, valid_time ORDER BY load_id)
          QUALIFY lag(load_id) OVER w IS NOT NULL)
    GROUP BY ALL""")

RECENT_RUNS = "SELECT * FROM etl_run_log ORDER BY run_id DESC LIMIT 5"

RUN_LOG_HEALTH = f"""
SELECT {local_day("started_at")} AS local_day, source, phase, count(*) AS n_entries,
       count(*) FILTER (status = 'success') AS n_success,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       coalesce(sum(rows_written) FILTER (status = 'success'), 0)::BIGINT AS rows_written,
       max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds,
       arg_max(error, last_id) AS last_error
FROM (SELECT * EXCLUDE (run_id), max(run_id) AS last_id FROM etl_run_log GROUP BY ALL)
GROUP BY ALL
"""

RUN_LOG_RECONCILE = f"""
WITH traced AS (
    SELECT insertion_id, source, data_type AS phase, count(DISTINCT (cell_id, valid_time)) AS n
    FROM ({_DELIVERED}) GROUP BY ALL),
entries AS (
    SELECT * FROM etl_run_log WHERE status = 'success'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY insertion_id, source, phase))
SELECT insertion_id, source, phase, coalesce(n, 0) AS found_rows, rows_written AS logged_rows,
       CASE WHEN run_id IS NULL THEN 'unlogged' WHEN found_rows = logged_rows THEN 'match'
            WHEN found_rows = 0 THEN 'no_rows' ELSE 'differs' END AS verdict
FROM traced FULL JOIN entries USING (insertion_id, source, phase) WHERE insertion_id IS NOT NULL
"""

REQUEST_FAILURE_CLASSES = """
SELECT source,
       CASE WHEN contains(translate(attempt, 'MINUTELY', 'minutely'), 'minutely') THEN 'retryable'
            ELSE 'fatal' END AS failure_class,
       substr(attempt, 1, 300) AS message, count(*) AS n_attempts,
       count(DISTINCT batch_id) AS n_requests,
       count(DISTINCT batch_id) FILTER (error IS NULL) AS n_recovered, max(sent_at) AS last_sent_at
FROM (SELECT *, unnest(retry_errors) AS attempt FROM fetch_requests
      UNION ALL SELECT *, error FROM fetch_requests)
WHERE attempt IS NOT NULL GROUP BY ALL
"""

TIME_ZONE_DAYS = f"""
WITH cell_days AS (
    SELECT time_zone, source, timezone(time_zone, valid_time)::DATE AS local_day, cell_id,
           count(*) AS n
    FROM ({per_source(lambda source: f"SELECT cell_id, valid_time FROM {long_history(source)}")}),
         (VALUES ('Asia/Kolkata'), ('UTC'), ('America/New_York')) zones(time_zone)
    GROUP BY ALL),
bounded AS (
    SELECT *, timezone(time_zone, local_day::TIMESTAMP) AS day_start,
           timezone(time_zone, (local_day + 1)::TIMESTAMP) AS day_end,
           ((epoch(day_end) - epoch(day_start)) / 3600)::INT AS expected_hours
    FROM cell_days)
SELECT time_zone, source, local_day, day_start, day_end, expected_hours, sum(n)::BIGINT AS n_rows,
       count(*) AS n_cells, count(*) FILTER (n >= expected_hours) AS n_complete
FROM bounded GROUP BY ALL
"""
