"""Building blocks of the `duckdb_sql` modules.

Those modules restate each query as plain, brute-force SQL for DuckDB, over views named like the
input tables. The tests compare the two; no job runs this SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from hourmesh.config import AIR_QUALITY, SOURCES, WEATHER, Source

KEY = "cell_id, valid_time, data_type"


def finite(value: str) -> str:
    return f"(CASE WHEN isfinite({value}) THEN {value}::DOUBLE END)"


def no_nan(value: str) -> str:
    """Avoids isnan, which DuckDB may answer from Parquet statistics that leave NaN out."""
    return f"(CASE WHEN isfinite({value}) OR isinf({value}) THEN {value} END)"


def nans_to_null(*columns: str) -> str:
    return ", ".join(
        f"{no_nan(column)} AS {column.split('.')[-1]}" for column in columns
    )


def to_smallint(value: str) -> str:
    return f"try_cast(round({value}::DOUBLE) AS SMALLINT)"


def local_day(instant: str = "valid_time") -> str:
    return f"(DATE '1970-01-01' + floor((epoch({instant}) + 19800) / 86400)::INT)"


def local_hour(instant: str = "valid_time") -> str:
    return f"(floor((epoch({instant}) + 19800) / 3600)::BIGINT % 24)::INT"


def qualify_first_row(key: str, order: str) -> str:
    return f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order}) = 1"


def latest_rows(source: Source, where: str = "true") -> str:
    return f"(SELECT * FROM {source.loads_table} WHERE {where} {qualify_first_row(KEY, 'load_id DESC')})"


def long_history(source: Source) -> str:
    return f"""(
        SELECT * FROM (FROM {source.loads_table} WHERE data_type = 'historical'
                       UNION ALL BY NAME FROM {source.archive_table})
        {qualify_first_row("cell_id, valid_time", "load_id DESC NULLS LAST")})"""


def per_source(select: Callable[[Source], str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{s.name}' AS source, * FROM ({select(s)})" for s in SOURCES
    )


WEATHER_STORE = latest_rows(WEATHER)
AIR_STORE = latest_rows(AIR_QUALITY)
WEATHER_HISTORY = latest_rows(WEATHER, "data_type = 'historical'")
AIR_HISTORY = latest_rows(AIR_QUALITY, "data_type = 'historical'")


def violation_conditions(source: Source) -> dict[str, str]:
    """Per store rule, the condition under which a row breaks it."""
    ranges = {
        f"range:{column}": f"{no_nan(column)} NOT BETWEEN {low} AND '{high or 'inf'}'::FLOAT"
        for column, low, high in source.bounds
    }
    return ranges | {
        "null:src_lat": f"{no_nan('src_lat')} IS NULL",
        "null:src_lon": f"{no_nan('src_lon')} IS NULL",
        "null:pipeline_run_id": "pipeline_run_id IS NULL",
        "null:inserted_at": "inserted_at IS NULL",
        "domain:data_type": "data_type NOT IN ('historical', 'forecast')",
        "fk:cell_id": "cell_id NOT IN (SELECT cell_id FROM grid_master)",
    }


def broken_rules(source: Source) -> str:
    tests = violation_conditions(source)
    names = [f"CASE WHEN {tests[rule]} THEN '{rule}' END" for rule in sorted(tests)]
    return f"concat_ws(',', {', '.join(names)})"


MATCHED_RESPONSES = f"""(
    SELECT *, NOT coalesce(
        n_steps IS NOT NULL
        AND len([series FOR series IN variables[1:n_series] IF len(series) = n_steps]) = n_series,
        false) AS malformed
    FROM (
        SELECT r.*, cell_id, source, data_type, window_start, window_end,
               CASE source WHEN 'weather' THEN 46 ELSE 17 END AS n_series,
               CASE WHEN interval_s > 0 AND time_end >= time_start
                    THEN ceil((time_end - time_start) / interval_s)::BIGINT END AS n_steps
        FROM (SELECT * FROM fetch_responses {qualify_first_row("batch_id, ordinal", "batch_id")}) r
        JOIN fetch_requests USING (batch_id) JOIN request_cells USING (batch_id, ordinal)
        WHERE error IS NULL))"""


def hourly_rows(source: Source) -> str:
    """The hour rows of a source's readable responses, with a stand-in for a run's lineage."""
    coordinates = ("src_lat", "src_lon", "latitude", "longitude")
    series = ", ".join(
        f"unnest(variables[{n}]) AS {name}"
        for n, name in enumerate(source.variables, start=1)
    )
    return f"""(
        SELECT * REPLACE ({nans_to_null(*coordinates, *source.variables)}),
               '{source.pipeline_run_id}' AS pipeline_run_id, now() AS inserted_at
        FROM (
            SELECT batch_id, ordinal, window_start, window_end, cell_id,
                   latitude::FLOAT AS src_lat, longitude::FLOAT AS src_lon, latitude, longitude,
                   to_timestamp(time_start + unnest(range(n_steps)) * interval_s) AS valid_time,
                   {series}, data_type
            FROM {MATCHED_RESPONSES} WHERE source = '{source.name}' AND NOT malformed))"""


CENTROIDS = r"""(
    SELECT line_id, nullif(f[2], '') AS pincode,
           try_cast(f[10] AS DOUBLE) AS lat, try_cast(f[11] AS DOUBLE) AS lon
    FROM (SELECT line_id, string_split(line_text, chr(9)) AS f FROM postal_lines)
    WHERE len(f) = 12 AND regexp_full_match(f[10], '-?[0-9]+(\.[0-9]+)?')
      AND regexp_full_match(f[11], '-?[0-9]+(\.[0-9]+)?'))"""

EDGES = """(
    SELECT area_id, polygon_no, ring_no, a.lon AS x1, a.lat AS y1, b.lon AS x2, b.lat AS y2
    FROM (
        SELECT area_id, polygon_no, ring_no, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b
        FROM (
            SELECT area_id, polygon_no, unnest(range(len(rings))) AS ring_no, unnest(rings) AS ring
            FROM (
                SELECT area_id, unnest(range(len(polygons))) AS polygon_no,
                       unnest(polygons) AS rings
                FROM admin_areas)))
    WHERE a <> b)"""


def point_in_area_tests(points: str) -> str:
    """Per distinct point and area at its latitude: crossing parity, and if it is on a ring."""
    return f"""(
        SELECT lat, lon, area_id,
               count(*) FILTER ((y1 > lat) <> (y2 > lat)
                                AND lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1 AS odd,
               bool_or((x2 - x1) * (lat - y1) = (y2 - y1) * (lon - x1)
                       AND lon BETWEEN least(x1, x2) AND greatest(x1, x2)) AS on_ring
        FROM (SELECT DISTINCT lat, lon FROM {points})
        JOIN (SELECT *, unnest(generate_series(floor(8 * least(y1, y2))::INT,
                                               floor(8 * greatest(y1, y2))::INT)) AS band
              FROM {EDGES}) ON band = floor(8 * lat)
        WHERE lat BETWEEN least(y1, y2) AND greatest(y1, y2)
        GROUP BY ALL)"""


def containing_areas(points: str) -> str:
    """The points that are inside an area, with the count of such areas and the lowest one."""
    return f"""(
        SELECT lat, lon, n_areas, area_id, name_1 AS state, name_2 AS district
        FROM (SELECT lat, lon, count(*) AS n_areas, min(area_id) AS area_id
              FROM {point_in_area_tests(points)} WHERE odd AND NOT on_ring GROUP BY ALL)
        JOIN admin_areas USING (area_id))"""


def country_interior(points: str) -> str:
    """The points inside an area, or on a ring with land in each of 32 directions close around."""
    return f"""(
        WITH tests AS MATERIALIZED {point_in_area_tests(points)},
        probes AS MATERIALIZED (
            SELECT p.lat AS at_lat, p.lon AS at_lon,
                   p.lat + 1e-8 * sin(0.1 + n * pi() / 16) AS lat,
                   p.lon + 1e-8 * cos(0.1 + n * pi() / 16) AS lon
            FROM (SELECT DISTINCT lat, lon, unnest(range(32)) AS n FROM tests WHERE on_ring) p)
        SELECT lat, lon FROM tests WHERE odd AND NOT on_ring
        UNION
        SELECT at_lat, at_lon FROM probes
        SEMI JOIN (SELECT * FROM {point_in_area_tests("probes")} WHERE odd) USING (lat, lon)
        GROUP BY ALL HAVING count(*) = 32)"""


def nearest_centroids(points: str) -> str:
    """The points with a centroid within reach, and its pincode and distance."""
    return f"""(
        SELECT p.lat, p.lon, pincode,
               sqrt((c.lat - p.lat) * (c.lat - p.lat) + (c.lon - p.lon) * (c.lon - p.lon))
                   AS distance_deg
        FROM (SELECT DISTINCT lat, lon FROM {points}) p
        JOIN {CENTROIDS} c ON c.lat BETWEEN p.lat - 1 AND p.lat + 1
        WHERE distance_deg <= 0.6
        {qualify_first_row("p.lat, p.lon", "distance_deg, pincode NULLS LAST")})"""


def labels(points: str) -> str:
    return f"""(
        SELECT lat, lon, state, district, CASE WHEN state IS NOT NULL THEN pincode END AS pincode
        FROM {containing_areas(points)} LEFT JOIN {nearest_centroids(points)} USING (lat, lon))"""


ADJACENT_CELLS = """(
    WITH cells AS (
        SELECT cell_id, round(latitude::DOUBLE * 100) AS y, round(longitude::DOUBLE * 100) AS x
        FROM grid_master)
    SELECT a.cell_id, b.cell_id AS neighbour
    FROM cells a JOIN cells b ON b.y BETWEEN a.y - 1 AND a.y + 1 AND abs(a.x - b.x) <= 1)"""
