"""Reference DuckDB SQL for the planning queries, used by the tests."""

from hourmesh.duckdb_parts import local_day, per_source

REQUEST_PLAN = """
WITH batches AS (
    SELECT n // 50 AS batch_no, min(cell_id) AS first_cell_id, max(cell_id) AS last_cell_id,
           count(*)::INT AS n_cells
    FROM (SELECT cell_id, row_number() OVER (ORDER BY cell_id) - 1 AS n FROM grid_master)
    GROUP BY ALL),
requests AS (
    SELECT unnest(['weather', 'weather', 'air_quality', 'air_quality']) AS source,
           unnest(['historical', 'forecast', 'historical', 'forecast']) AS phase,
           unnest(['archive', 'forecast', 'air', 'air']) AS host,
           unnest([46, 46, 17, 17]) AS n_variables, *
    FROM batches)
SELECT * EXCLUDE (host, n_variables), n_cells * n_variables / 14 AS cost,
       sum(n_cells * n_variables) OVER (PARTITION BY host ORDER BY phase DESC, batch_no) / 14
           AS running_cost,
       running_cost <= 5000 AS within_hour, running_cost <= 10000 AS within_day
FROM requests
"""

RUN_QUOTA_TOTALS = """
SELECT unnest(['archive', 'forecast', 'air']) AS host, n AS n_cells,
       unnest([1, 1, 2]) * ceil(n / 50)::BIGINT AS n_requests, unnest(costs) AS cost,
       unnest(costs) / 5000 AS hour_share, unnest(costs) / 10000 AS day_share,
       unnest(costs) * 30 / 300000 AS month_share
FROM (SELECT count(*) AS n, [n * 46 / 14, n * 46 / 14, 2 * n * 17 / 14] AS costs FROM grid_master)
"""

_INCOMPLETE_DAYS = per_source(lambda source: f"""
    WITH hours AS (
        SELECT DISTINCT cell_id, valid_time, {local_day()} AS needed
        FROM {source.loads_table} WHERE data_type = 'historical'),
    span AS (SELECT min(needed) AS opens, max(needed) AS closes FROM hours)
    SELECT cell_id, opens + unnest(range(closes - opens + 1))::INT AS needed FROM grid_master, span
    EXCEPT
    SELECT cell_id, needed FROM hours WHERE (epoch_us(valid_time) + 19800000000) % 3600000000 = 0
    GROUP BY ALL HAVING count(*) = 24""")

REFETCH_REQUESTS = f"""
WITH days AS ({_INCOMPLETE_DAYS}),
runs AS (
    SELECT source, cell_id, min(needed) AS window_start, max(needed) AS window_end
    FROM (SELECT *, needed - (row_number() OVER (PARTITION BY source, cell_id ORDER BY needed))::INT
                        AS run
          FROM days)
    GROUP BY source, cell_id, run)
SELECT source, window_start, window_end, (row_number() OVER pull - 1) // 50 AS batch_no,
       ((row_number() OVER pull - 1) % 50)::INT AS ordinal, cell_id
FROM runs WINDOW pull AS (PARTITION BY source, window_start, window_end ORDER BY cell_id)
"""

COSTED_REQUESTS = """(
    SELECT *,
           CASE WHEN source = 'air_quality' THEN 'air' WHEN data_type = 'historical' THEN 'archive'
                ELSE 'forecast' END AS host,
           (SELECT count(*) FROM request_cells c WHERE c.batch_id = r.batch_id)
               * CASE source WHEN 'weather' THEN 46 ELSE 17 END
               * greatest(window_end - window_start + 1, 14) AS units
    FROM fetch_requests r)"""

QUOTA_USAGE = f"""
SELECT batch_id, host, units / 196 AS cost,
       sum(units) OVER (sending RANGE 59999999 PRECEDING) / 196 AS minute_cost,
       sum(units) OVER (sending RANGE 3599999999 PRECEDING) / 196 AS hour_cost,
       sum(units) OVER (sending RANGE 86399999999 PRECEDING) / 196 AS day_cost,
       CASE WHEN day_cost > 10000 THEN 'day' WHEN hour_cost > 5000 THEN 'hour'
            WHEN minute_cost > 600 THEN 'minute' ELSE 'none' END AS over_limit
FROM {COSTED_REQUESTS} WINDOW sending AS (PARTITION BY host ORDER BY epoch_us(sent_at))
"""

RUN_WINDOWS = """
WITH orders AS (
    SELECT *, unnest(['weather', 'air_quality']) AS source FROM job_orders
    WHERE run_date IS NOT NULL),
horizons AS (
    SELECT *, CASE WHEN command = 'all' THEN 7
                   WHEN source = 'weather' THEN coalesce(nullif(weather_days, 0), 7)
                   ELSE least(coalesce(nullif(air_days, 0), 7), 7) END AS n
    FROM orders WHERE command IN ('run', 'all', 'forecast'))
SELECT order_id, 'historical' AS phase, source, run_date - 7 AS window_start,
       run_date - 5 AS window_end, 3 AS n_days,
       concat_ws('_', source, window_start, window_end) AS tag
FROM orders WHERE command IN ('run', 'all', 'daily')
UNION ALL
SELECT order_id, 'forecast', source, run_date, run_date + (n - 1), n,
       source || '_forecast_' || run_date
FROM horizons WHERE n > 0
"""

_CHUNKS = """(
    WITH RECURSIVE cuts AS (
        SELECT order_id, end_date, coalesce(chunk_months, 1) AS n, start_date AS opens,
               (date_trunc('month', start_date) + to_months(n))::DATE AS next_opens
        FROM job_orders WHERE command = 'historical' AND start_date <= end_date AND n >= 1
        UNION ALL
        SELECT order_id, end_date, n, next_opens, (next_opens + to_months(n))::DATE
        FROM cuts WHERE next_opens <= end_date)
    SELECT order_id, source, greatest(opens, first_day) AS chunk_start, chunk_end,
           (chunk_end - chunk_start + 1)::INT AS n_days,
           concat_ws('_', source, chunk_start, chunk_end) AS tag
    FROM (SELECT order_id, opens, least(next_opens - 1, end_date) AS chunk_end,
                 unnest(['weather', 'air_quality']) AS source,
                 unnest([DATE '1940-01-01', DATE '2022-08-01']) AS first_day
          FROM cuts)
    JOIN job_orders USING (order_id)
    WHERE chunk_end >= first_day AND (sources IS NULL OR list_contains(sources, source)))"""

MONTH_CHUNK_PLAN = f"SELECT * FROM {_CHUNKS}"

PENDING_CHUNKS = f"""
SELECT file_path, n_days, count(*) AS n_orders, min(order_id) AS first_order_id,
       size_bytes IS NOT NULL AS rewrite
FROM (SELECT *, region_name || '/historical/' || source || '/' || tag || '.csv' AS file_path
      FROM {_CHUNKS} JOIN job_orders USING (order_id))
LEFT JOIN output_files USING (file_path)
WHERE size_bytes IS NULL OR NOT skip_existing GROUP BY ALL
"""

_BACKFILLS = """(
    SELECT * FROM job_orders
    WHERE command = 'backfill' AND start_date <= end_date AND n_cells > 0)"""

_BATCHES = f"""(
    SELECT *, least(n_cells - 50 * batch_no, 50) AS cells,
           cells * 46 * greatest(end_date - start_date + 1, 14) AS units
    FROM (SELECT *, unnest(range(ceil(n_cells / 50)::INT)) AS batch_no FROM {_BACKFILLS}))"""

PENDING_BATCHES = rf"""
WITH manifests AS (
    SELECT file_path,
           CASE WHEN json_valid(file_text) THEN (file_text -> '$.done_batches')::TEXT END AS listed,
           coalesce(regexp_full_match(listed, '\[[-0-9,]*\]'), false) AS readable
    FROM output_files)
SELECT order_id, batch_no::INT AS batch_no, cells::INT AS n_cells,
       CASE readable WHEN true THEN 'read' WHEN false THEN 'damaged' ELSE 'absent' END
           AS manifest_state,
       units / 196 AS cost
FROM {_BATCHES} LEFT JOIN manifests ON file_path
     = region_name || '/raw/weather/' || start_date || '_' || end_date || '/_manifest.json'
WHERE NOT coalesce(readable AND list_contains(try_cast(listed AS BIGINT[]), batch_no), false)
"""

BACKFILL_YEAR_COSTS = f"""
SELECT region_name, y::INT AS calendar_year, count(*) AS n_orders,
       sum(n_cells * d * 24)::BIGINT AS expected_rows,
       sum(n_cells * (46 / 14) * greatest(d / 14, 1)) AS cost
FROM (SELECT *, least(end_date, make_date(y, 12, 31))
                - greatest(start_date, make_date(y, 1, 1)) + 1 AS d
      FROM (SELECT *, unnest(range(year(start_date), year(end_date) + 1)) AS y FROM {_BACKFILLS}))
GROUP BY ALL
"""

QUOTA_DAY_PACKING = f"""
WITH RECURSIVE batches AS MATERIALIZED (
    SELECT region_name, order_id, units,
           row_number() OVER (PARTITION BY region_name ORDER BY order_id, batch_no) AS turn
    FROM {_BATCHES}),
packed AS (
    SELECT *, 1::BIGINT AS on_day, units AS used FROM batches WHERE turn = 1
    UNION ALL
    SELECT b.*, on_day + (used + b.units > 1960000)::INT,
           CASE WHEN used + b.units > 1960000 THEN b.units ELSE used + b.units END
    FROM packed p JOIN batches b ON b.region_name = p.region_name AND b.turn = p.turn + 1)
SELECT order_id, region_name, count(*)::INT AS n_batches, sum(units) / 196 AS cost,
       min(on_day) AS first_day, max(on_day) AS last_day
FROM packed GROUP BY ALL
"""
