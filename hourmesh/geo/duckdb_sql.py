"""Brute-force DuckDB reference SQL for testing the geospatial queries."""

from hourmesh.duckdb_parts import (
    CENTROIDS,
    EDGES,
    ADJACENT_CELLS,
    point_in_area_tests,
    containing_areas,
    country_interior,
    labels,
    nearest_centroids,
)

_STORED_CELLS = (
    "SELECT *, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon FROM grid_master"
)

GRID_MESH = f"""
WITH parallels AS (
    SELECT step, 6.5 + step * unnest(range(floor(31 / step)::INT + 1)) AS lat
    FROM (SELECT unnest([1, 0.5, 0.25]::DOUBLE[]) AS step)),
mesh AS MATERIALIZED (
    SELECT step, lat, 68 + step * unnest(range(floor(29.5 / step)::INT + 1)) AS lon FROM parallels)
SELECT step AS resolution_deg,
       row_number() OVER (PARTITION BY step ORDER BY lat, lon) - 1 AS cell_id,
       lat, lon, coalesce(inside, false) AS kept
FROM mesh LEFT JOIN (SELECT *, true AS inside FROM {country_interior("mesh")}) USING (lat, lon)
"""

GRID_RESOLUTION_SUMMARY = f"""
SELECT resolution_deg, count(*) AS n_mesh, count(*) FILTER (kept) AS n_kept,
       min(lat) FILTER (kept) AS lat_min, max(lat) FILTER (kept) AS lat_max,
       min(lon) FILTER (kept) AS lon_min, max(lon) FILTER (kept) AS lon_max,
       ceil(n_kept / 50)::BIGINT AS n_batches, 1 - n_kept / n_mesh AS saved_share,
       2 * n_kept * (46 / 14 + 17 / 14) AS run_cost
FROM ({GRID_MESH}) GROUP BY resolution_deg
"""

REGION_FILTER = f"""
WITH cells AS ({_STORED_CELLS})
SELECT cell_id, latitude, longitude
FROM cells SEMI JOIN {country_interior("cells")} USING (lat, lon)
"""

REGION_FILTER_BUFFERED = f"""
WITH cells AS ({_STORED_CELLS}),
land AS (
    SELECT cell_id FROM cells JOIN {point_in_area_tests("cells")} USING (lat, lon) WHERE odd OR on_ring),
feet AS (
    SELECT cell_id, lon - x1 AS px, lat - y1 AS py, x2 - x1 AS ex, y2 - y1 AS ey,
           least(greatest((px * ex + py * ey) / (ex * ex + ey * ey), 0), 1) AS t
    FROM cells JOIN {EDGES} ON lat >= least(y1, y2) - 0.125 AND lat <= greatest(y1, y2) + 0.125),
coast AS (SELECT cell_id FROM feet WHERE sqrt((px - t * ex) ** 2 + (py - t * ey) ** 2) < 0.125)
SELECT cell_id, latitude, longitude, cell_id NOT IN (FROM land) AS offshore
FROM cells WHERE cell_id IN (FROM land UNION FROM coast)
"""

POSTAL_SCAN = r"""
WITH lines AS (
    SELECT line_id, string_split(line_text, chr(9)) AS parts,
           CASE WHEN len(parts) = 12 THEN [nullif(part, '') FOR part IN parts] END AS f,
           try_cast(regexp_extract(f[10], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lat,
           try_cast(regexp_extract(f[11], '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS lon
    FROM postal_lines)
SELECT line_id,
       CASE WHEN f IS NULL THEN 'malformed' WHEN lat + lon IS NULL THEN 'no_coordinates'
            ELSE 'ok' END AS status,
       f[1] AS country, f[2] AS pincode, f[3] AS place, f[4] AS state, f[5] AS state_code,
       f[6] AS district, f[7] AS admin2_code, f[8] AS admin3, f[9] AS admin3_code,
       lat, lon, f[12] AS accuracy
FROM lines
"""

POINT_IN_DISTRICT = f"""
SELECT line_id, coalesce(n_areas, 0)::INT AS n_areas, area_id, state, district
FROM {CENTROIDS} LEFT JOIN {containing_areas(CENTROIDS)} USING (lat, lon)
"""

NEAREST_PINCODE = f"""
WITH cells AS ({_STORED_CELLS})
SELECT cell_id, n.pincode, distance_deg
FROM cells c LEFT JOIN {nearest_centroids("cells")} n
  ON c.lat = n.lat AND c.lon = n.lon AND c.state IS NOT NULL
"""

ENRICH_FACT_ROWS = f"""
WITH facts AS (SELECT *, src_lat::DOUBLE AS lat, src_lon::DOUBLE AS lon FROM weather_loads),
points AS (SELECT DISTINCT lat, lon FROM facts WHERE isfinite(lat) AND isfinite(lon))
SELECT load_id, cell_id, valid_time, state, district, pincode,
       data_type, pipeline_run_id, insertion_id, inserted_at
FROM facts LEFT JOIN {labels("points")} USING (lat, lon)
"""

FILL_BLANK_LABELS = f"""
WITH RECURSIVE blank AS (SELECT cell_id FROM grid_master WHERE state IS NULL),
steps AS MATERIALIZED (SELECT * FROM {ADJACENT_CELLS} WHERE neighbour IN (FROM blank)),
walks(cell_id, hops, donor) AS (
    SELECT cell_id, 0, cell_id FROM grid_master WHERE state IS NOT NULL
    UNION
    SELECT neighbour, hops + 1, min(donor) FROM walks JOIN steps USING (cell_id)
    WHERE hops < (SELECT count(*) FROM blank) GROUP BY ALL),
best AS (SELECT cell_id, min(hops) AS hops, arg_min(donor, hops) AS donor FROM walks GROUP BY ALL)
SELECT blank.cell_id, hops, donor AS donor_cell_id, state, district
FROM blank LEFT JOIN best USING (cell_id) LEFT JOIN grid_master m ON m.cell_id = donor
"""
