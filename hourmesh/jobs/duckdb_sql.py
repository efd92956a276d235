"""DuckDB reference SQL that computes the expected job outputs for the tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from hourmesh.config import SOURCES, WEATHER, Source
from hourmesh.duckdb_parts import (
    KEY,
    MATCHED_RESPONSES,
    violation_conditions,
    latest_rows,
    finite,
    qualify_first_row,
    hourly_rows,
    labels,
    no_nan,
    per_source,
    to_smallint,
)
from hourmesh.geo.duckdb_sql import GRID_MESH

_PULL_KEY = "source, data_type, window_start, window_end"
_FIRST_DAY = date(2024, 6, 14)
_SECOND_DAY = date(2024, 6, 15)
_WINDOW_OFFSET_DAYS = {"historical": (-7, -5), "forecast": (0, 6)}

Step = tuple[date, str, str, date, date]


def _build_run_steps(
    day: date, phases: Sequence[str] = tuple(_WINDOW_OFFSET_DAYS)
) -> list[Step]:
    return [
        (
            day,
            source.name,
            phase,
            *(day + timedelta(offset) for offset in _WINDOW_OFFSET_DAYS[phase]),
        )
        for phase in phases
        for source in SOURCES
    ]


def _replay_ctes(
    steps: Sequence[Step],
    failure_condition: str,
    air_value: str = "pm10",
    ignored_rule: str | None = None,
) -> str:
    """Build the CTEs `steps` (each step's outcome) and `written` (the rows each step writes).

    A step fails when `failure_condition` is true, and later steps in the same run are not reached.
    """

    def build_source_query(source: Source) -> str:
        conditions = [
            sql
            for rule, sql in violation_conditions(source).items()
            if rule != ignored_rule
        ]
        return f"""
            SELECT window_start, window_end, {KEY}, src_lat, src_lon,
                   {"temperature_2m" if source is WEATHER else air_value} AS value,
                   {len(source.variables)} - list_count([{", ".join(source.variables)}]) AS missing,
                   {" OR ".join(conditions)} AS breaks_rule
            FROM {hourly_rows(source)}
            {qualify_first_row(f"window_start, window_end, {KEY}", "batch_id DESC, ordinal DESC")}"""

    values_sql = ", ".join(
        f"({step_index}, DATE '{day}', '{source}', '{phase}', DATE '{start}', DATE '{end}')"
        for step_index, (day, source, phase, start, end) in enumerate(steps)
    )
    return f"""
    pulled AS MATERIALIZED ({per_source(build_source_query)}),
    faults AS (
        SELECT {_PULL_KEY}, 'refused' AS fault FROM fetch_requests WHERE error IS NOT NULL
        UNION SELECT {_PULL_KEY}, 'malformed' FROM {MATCHED_RESPONSES} WHERE malformed
        UNION SELECT {_PULL_KEY}, 'invalid' FROM pulled WHERE breaks_rule),
    steps AS MATERIALIZED (
        SELECT *, {failure_condition} AS failed,
               count(*) FILTER ({failure_condition}) OVER (PARTITION BY run_day ORDER BY step
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS reached
        FROM (SELECT step, run_day, {_PULL_KEY}, count(*) FILTER (fault = 'refused') > 0 AS refused,
                     count(*) FILTER (fault = 'malformed') > 0 AS malformed,
                     count(*) FILTER (fault = 'invalid') > 0 AS invalid
              FROM (VALUES {values_sql}) planned(step, run_day, {_PULL_KEY})
              LEFT JOIN faults USING ({_PULL_KEY}) GROUP BY ALL)),
    written AS (
        SELECT * FROM steps JOIN pulled USING ({_PULL_KEY}) WHERE reached AND NOT (failed OR refused))
    """


_SEED_ROWS = per_source(
    lambda s: f"SELECT {KEY}, {'temperature_2m' if s is WEATHER else 'pm10'}, -1 FROM {latest_rows(s)}"
)

RUN_COMBINED = f"""
WITH {_replay_ctes(_build_run_steps(_FIRST_DAY) + _build_run_steps(_SECOND_DAY), "NOT refused AND (malformed OR invalid)")},
writes AS (SELECT source, {KEY}, value, step AS written_at FROM written UNION ALL {_SEED_ROWS}),
stores AS (
    SELECT step, value FROM (SELECT step, source FROM steps) JOIN writes USING (source)
    WHERE written_at <= step {qualify_first_row(f"step, {KEY}", "written_at DESC")})
SELECT run_day, source, data_type AS phase,
       CASE WHEN refused THEN 'skipped' WHEN failed THEN 'failed' ELSE 'success' END AS status,
       (SELECT count(*) FROM written w WHERE w.step = s.step) AS rows_written,
       coalesce(n, 0) AS store_rows, coalesce(total, 0) AS store_sum
FROM steps s
LEFT JOIN (SELECT step, count(*) AS n, sum({finite("value")}) AS total FROM stores GROUP BY ALL)
USING (step) WHERE reached
"""

RUN_COMBINED_CSV = f"""
WITH {_replay_ctes(_build_run_steps(_FIRST_DAY) + _build_run_steps(_SECOND_DAY), "NOT refused AND malformed")}
SELECT source, {KEY}, run_day, src_lat, value FROM written
{qualify_first_row(f"source, {KEY}", "step DESC")}
"""

# Both queries exclude insertion_id, which differs between runs.
RUN_DAILY = f"""
WITH {_replay_ctes(_build_run_steps(_SECOND_DAY, ["historical"]), "refused OR malformed")}
SELECT source || '_2024-06-08_2024-06-10' AS output_name, cell_id, valid_time, src_lat, src_lon,
       value, missing::INT AS n_missing, data_type
FROM written
"""
RUN_FORECAST = f"""
WITH {_replay_ctes(_build_run_steps(_FIRST_DAY, ["forecast"]), "refused OR malformed", air_value="pm2_5")}
SELECT source || '_forecast_2024-06-14' AS output_name, cell_id, valid_time, src_lat, src_lon,
       value, data_type
FROM written
"""

_CHUNKS = [
    (_FIRST_DAY, source.name, "historical", *window)
    for source in SOURCES
    for window in (
        (date(2024, 5, 29), date(2024, 5, 31)),
        (date(2024, 6, 1), date(2024, 6, 2)),
    )
]

RUN_HISTORICAL = f"""
WITH {_replay_ctes(_CHUNKS, "refused OR malformed")}
SELECT source, window_start AS chunk_start, window_end AS chunk_end,
       CASE WHEN NOT reached THEN 'not_reached' WHEN failed THEN 'failed'
            WHEN step = 0 THEN 'exists' ELSE 'written' END AS status,
       count(cell_id) AS n_rows, coalesce(sum({finite("value")}), 0) AS value_sum
FROM steps LEFT JOIN (SELECT step, cell_id, value FROM written) USING (step) GROUP BY ALL
"""

BACKFILL_BATCHES = f"""
WITH batches AS (
    SELECT batch_id, error IS NULL
           AND batch_id NOT IN (SELECT batch_id FROM {MATCHED_RESPONSES} WHERE malformed) AS done
    FROM fetch_requests
    WHERE ({_PULL_KEY}) = ('weather', 'historical', DATE '2024-06-01', DATE '2024-06-07'))
SELECT batch_id, done, count(DISTINCT cell_id) AS n_cells, count(cell_id) AS n_rows,
       coalesce(sum({finite("temperature_2m")}), 0) AS temperature_sum
FROM batches LEFT JOIN (SELECT *, true AS done FROM {hourly_rows(WEATHER)}) USING (batch_id, done)
GROUP BY ALL
"""


def _dimension_rows(cells_sql: str, resolution_deg: float) -> str:
    return f"""(
        WITH cells AS MATERIALIZED ({cells_sql})
        SELECT cell_id, lat::FLOAT AS latitude, lon::FLOAT AS longitude,
               {resolution_deg}::FLOAT AS resolution_deg, state IS NOT NULL AS in_country,
               state, district, pincode
        FROM cells LEFT JOIN {labels("cells")} USING (lat, lon))"""


BUILD_MASTER = "SELECT * FROM " + _dimension_rows(
    f"SELECT * FROM ({GRID_MESH}) WHERE kept AND resolution_deg = 0.5", 0.5
)

_REQUESTED_CELLS = f"SELECT * FROM request_cells {qualify_first_row('cell_id', 'batch_id DESC, ordinal DESC')}"

MASTER_UPSERT = f"""
SELECT *, CASE WHEN cell_id IN (SELECT cell_id FROM grid_master) THEN 'updated'
               ELSE 'inserted' END AS outcome
FROM {_dimension_rows(_REQUESTED_CELLS, 0.01)}
UNION ALL BY NAME
SELECT *, 'kept' AS outcome FROM grid_master ANTI JOIN request_cells USING (cell_id)
"""

RUN_ALL = f"""
WITH {_replay_ctes(_build_run_steps(_SECOND_DAY), "NOT refused AND (malformed OR invalid)", "pm10", "fk:cell_id")}
SELECT source, data_type, state, count(DISTINCT cell_id) AS n_cells, count(*) AS n_rows,
       coalesce(sum({finite("value")}), 0) AS value_sum
FROM written JOIN ({MASTER_UPSERT}) USING (cell_id) GROUP BY ALL
"""

_TWO_RUNS = _build_run_steps(_FIRST_DAY) + _build_run_steps(_SECOND_DAY)

RUN_TO_DATABASE = f"""
WITH {_replay_ctes(_TWO_RUNS, "NOT refused AND (malformed OR invalid)", "pm10", "fk:cell_id")},
stores AS (
    SELECT s.step, cell_id, value FROM (SELECT step, source FROM steps) s
    JOIN written w ON w.source = s.source AND w.step <= s.step
    {qualify_first_row(f"s.step, {KEY}", "w.step DESC")}),
contents AS (
    SELECT step, count(*) AS n, count(state) AS located, sum({finite("value")}) AS total
    FROM stores JOIN {_dimension_rows(_REQUESTED_CELLS, 0.01)} USING (cell_id) GROUP BY ALL)
SELECT run_day, source, data_type AS phase,
       CASE WHEN refused THEN 'skipped' WHEN failed THEN 'failed' ELSE 'success' END AS status,
       (SELECT count(*) FROM written w WHERE w.step = s.step) AS rows_written,
       coalesce(n, 0) AS store_rows, coalesce(located, 0) AS located_rows,
       coalesce(total, 0) AS store_sum
FROM steps s LEFT JOIN contents USING (step) WHERE reached
"""


def _column_completeness_sql(source: Source) -> str:
    def get_column_spec(name: str) -> tuple[str, str, str]:
        if name in ("weather_code", "is_day"):
            return name, "smallint", to_smallint(name)
        return name, "float", no_nan(name)

    names, dtypes, exprs = zip(
        ("cell_id", "bigint", "cell_id"),
        *map(get_column_spec, ("src_lat", "src_lon")),
        ("valid_time", "timestamp", "valid_time"),
        *map(get_column_spec, source.variables),
        *(
            (name, "string", name)
            for name in ("data_type", "pipeline_run_id", "insertion_id")
        ),
        ("inserted_at", "timestamp", "inserted_at"),
    )
    return f"""
        SELECT unnest(range({len(names)}))::INT + 1 AS column_position,
               unnest({list(names)}) AS column_name, unnest({list(dtypes)}) AS column_type,
               unnest([{", ".join(f"count({expr})" for expr in exprs)}]) AS n_filled
        FROM {latest_rows(source)}"""


INIT_STORE = f"SELECT * RENAME (source AS table_name) FROM ({per_source(_column_completeness_sql)})"

HARDEN_STORE = per_source(lambda source: f"""
    SELECT *, n_broken = 0 AS holds FROM (
        SELECT unnest({list(violation_conditions(source))}) AS rule_name, count(*) AS n_checked,
               unnest([{", ".join(f"count(*) FILTER ({condition})" for condition in violation_conditions(source).values())}])
                   AS n_broken
        FROM {latest_rows(source)})""")
