"""DuckDB reference SQL for testing the flatten and merge queries."""

from hourmesh.config import AIR_QUALITY, WEATHER
from hourmesh.duckdb_parts import (
    KEY,
    MATCHED_RESPONSES,
    WEATHER_STORE,
    broken_rules,
    latest_rows,
    qualify_first_row,
    hourly_rows,
    no_nan,
    nans_to_null,
    per_source,
    to_smallint,
)

FLATTEN_RESPONSES = f"""
SELECT batch_id, ordinal, cell_id, latitude AS src_lat, longitude AS src_lon, valid_time,
       {", ".join(AIR_QUALITY.variables)}
FROM {hourly_rows(AIR_QUALITY)}
"""

# Excludes insertion_id and inserted_at, which differ between runs.
CONFORM_WEATHER_ROWS = f"""
SELECT * REPLACE ({to_smallint("weather_code")} AS weather_code,
                  {to_smallint("is_day")} AS is_day)
FROM (SELECT cell_id, src_lat, src_lon, valid_time, {", ".join(WEATHER.variables)},
             data_type, pipeline_run_id
      FROM {hourly_rows(WEATHER)} {qualify_first_row(KEY, "batch_id DESC, ordinal DESC")})
"""

RESPONSE_AUDIT = f"""
WITH asked AS (SELECT batch_id, list(ordinal) AS asked FROM request_cells GROUP BY ALL),
landed AS (SELECT batch_id, list(ordinal) AS landed FROM fetch_responses GROUP BY ALL),
spoilt AS (SELECT batch_id, count(*) AS n FROM {MATCHED_RESPONSES} WHERE malformed GROUP BY ALL)
SELECT batch_id,
       coalesce(len(asked), 0) AS n_requested,
       coalesce(len(list_distinct(landed)), 0) AS n_answered,
       coalesce(len(landed), 0) - n_answered AS n_repeats,
       n_requested - coalesce(len(list_intersect(asked, landed)), 0) AS n_missing,
       n_answered - (n_requested - n_missing) AS n_surplus,
       coalesce(n, 0) AS n_malformed,
       CASE WHEN source IS NULL THEN 'no_request' WHEN error IS NOT NULL THEN 'refused'
            WHEN n_malformed > 0 THEN 'malformed' WHEN n_missing + n_surplus > 0 THEN 'mismatch'
            ELSE 'complete' END AS status
FROM fetch_requests FULL JOIN landed USING (batch_id)
LEFT JOIN asked USING (batch_id) LEFT JOIN spoilt USING (batch_id)
"""

UPSERT_LAST_WRITE = f"""
SELECT {KEY}, load_id, {nans_to_null("temperature_2m", "precipitation", "wind_gusts_10m")},
       insertion_id, inserted_at
FROM {WEATHER_STORE}
"""

UPSERT_LATEST_FETCH = f"""
SELECT {KEY}, load_id, {nans_to_null("pm2_5", "dust", "us_aqi")}, insertion_id, inserted_at
FROM air_loads {qualify_first_row(KEY, "inserted_at DESC NULLS FIRST, load_id DESC")}
"""

LOAD_CHANGE_COUNTS = per_source(lambda source: f"""
    SELECT load_id, count(*) AS n_rows, count(*) - count(earlier) AS n_inserted,
           count(earlier) AS n_updated, count(*) - count(later) AS n_surviving,
           (sum(n_inserted) OVER (ORDER BY load_id))::BIGINT AS total_rows
    FROM (SELECT load_id, lag(load_id) OVER w AS earlier, lead(load_id) OVER w AS later
          FROM (SELECT DISTINCT {KEY}, load_id FROM {source.loads_table})
          WINDOW w AS (PARTITION BY {KEY} ORDER BY load_id))
    GROUP BY load_id""")

STORE_AS_OF = f"""
SELECT {KEY}, past.load_id, past.insertion_id,
       {no_nan("past.temperature_2m")} AS temperature_then,
       {no_nan("present.temperature_2m")} AS temperature_now,
       past.load_id <> present.load_id AS replaced
FROM {latest_rows(WEATHER, "inserted_at <= TIMESTAMPTZ '2024-06-10 00:00:00+00'")} past
JOIN {WEATHER_STORE} present USING ({KEY})
"""

LOAD_ALL_OR_NOTHING = per_source(lambda source: f"""
    WITH checked AS (
        SELECT DISTINCT load_id, {KEY}, {broken_rules(source)} AS broken FROM {source.loads_table}),
    named AS (
        SELECT load_id, string_agg(DISTINCT name, ',' ORDER BY name) AS names
        FROM (SELECT load_id, unnest(string_split(broken, ',')) AS name FROM checked)
        WHERE name <> '' GROUP BY ALL),
    kept AS (
        SELECT max(load_id) AS load_id FROM checked ANTI JOIN named USING (load_id) GROUP BY {KEY})
    SELECT load_id, count(*) AS n_rows, count(*) FILTER (broken <> '') AS n_bad_rows,
           coalesce(names, '') AS broken_rules, names IS NULL AS accepted,
           coalesce(n, 0) AS n_stored
    FROM checked LEFT JOIN named USING (load_id)
    LEFT JOIN (SELECT load_id, count(*) AS n FROM kept GROUP BY ALL) USING (load_id)
    GROUP BY ALL""")

QUARANTINE_ROWS = per_source(lambda source: f"""
    SELECT DISTINCT * FROM (
        SELECT load_id, {KEY}, {broken_rules(source)} AS broken_rules FROM {source.loads_table})
    WHERE broken_rules <> ''""")
