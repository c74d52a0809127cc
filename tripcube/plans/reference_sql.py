"""Reference SQL (DuckDB dialect) for the core jobs, over the landed tables as views.

Written independently of the Spark plans, to test them: each constant states what one job
returns, and the tests compare the Spark result with DuckDB's.
"""

from __future__ import annotations

# Decoded observations: whitespace tokens, '*'-runs and malformed tokens as NULL.
OBSERVATIONS_CTE = r"""
obs_tokens AS (
  SELECT source_file, line_no, loaded_at, regexp_extract_all(line, '[^ \t]+') AS tok
  FROM weather_lines
),
observations AS (
  SELECT source_file, line_no, loaded_at, tok[1] AS usaf, tok[2] AS wban,
    CASE WHEN regexp_full_match(tok[3], '[0-9]{12}')
         THEN try_strptime(tok[3], '%Y%m%d%H%M') END AS obs_ts,
    CASE WHEN regexp_full_match(tok[13], '[+-]?[0-9]+') THEN TRY_CAST(tok[13] AS INTEGER) END AS mw1,
    CASE WHEN regexp_full_match(tok[14], '[+-]?[0-9]+') THEN TRY_CAST(tok[14] AS INTEGER) END AS mw2,
    CASE WHEN regexp_full_match(tok[15], '[+-]?[0-9]+') THEN TRY_CAST(tok[15] AS INTEGER) END AS mw3,
    CASE WHEN regexp_full_match(tok[16], '[+-]?[0-9]+') THEN TRY_CAST(tok[16] AS INTEGER) END AS mw4,
    CASE WHEN regexp_full_match(tok[17], '[+-]?[0-9]+') THEN TRY_CAST(tok[17] AS INTEGER) END AS aw1,
    CASE WHEN regexp_full_match(tok[18], '[+-]?[0-9]+') THEN TRY_CAST(tok[18] AS INTEGER) END AS aw2,
    CASE WHEN regexp_full_match(tok[19], '[+-]?[0-9]+') THEN TRY_CAST(tok[19] AS INTEGER) END AS aw3,
    CASE WHEN regexp_full_match(tok[20], '[+-]?[0-9]+') THEN TRY_CAST(tok[20] AS INTEGER) END AS aw4,
    CASE WHEN regexp_full_match(tok[22], '[+-]?[0-9]+') THEN TRY_CAST(tok[22] AS INTEGER) END AS temp_f
  FROM obs_tokens
  WHERE len(tok) >= 3 AND tok[1] <> 'USAF'
)"""

HOURLY_CTE = OBSERVATIONS_CTE + r""",
obs_keyed AS (
  SELECT *,
    timezone('America/New_York', timezone('UTC',
      date_trunc('hour', obs_ts + INTERVAL 29 MINUTE))) AS local_ts,
    greatest(coalesce(mw1, 0), coalesce(mw2, 0), coalesce(mw3, 0), coalesce(mw4, 0),
             coalesce(aw1, 0), coalesce(aw2, 0), coalesce(aw3, 0), coalesce(aw4, 0)) AS weather_code
  FROM observations WHERE obs_ts IS NOT NULL
),
obs_ranked AS (
  SELECT CAST(year(local_ts) AS INTEGER) AS year, CAST(month(local_ts) AS INTEGER) AS month,
    CAST(day(local_ts) AS INTEGER) AS day, CAST(hour(local_ts) AS INTEGER) AS hour,
    source_file, line_no, usaf, obs_ts, CAST(weather_code AS INTEGER) AS weather_code,
    CASE WHEN weather_code < 50 THEN 'NoPrecipitation' WHEN weather_code < 60 THEN 'Drizzle'
         WHEN weather_code < 70 THEN 'Rain' WHEN weather_code < 80 THEN 'SolidPrecipitation'
         ELSE 'ShoweryPrecipitation' END AS weather,
    temp_f,
    CASE WHEN temp_f IS NOT NULL THEN CAST(greatest(0, floor(temp_f / 20.0) + 1) AS INTEGER) END AS temp_band,
    row_number() OVER (PARTITION BY year(local_ts), month(local_ts), day(local_ts), hour(local_ts)
                       ORDER BY loaded_at, source_file, line_no) AS rn
  FROM obs_keyed
),
hourly AS (
  SELECT year, month, day, hour, source_file, line_no, usaf, obs_ts, weather_code, weather,
         temp_f, temp_band
  FROM obs_ranked WHERE rn = 1
)"""

TRIPS_CTE = r"""
trip_split AS (
  SELECT source_file, line_no, line, string_split(line, ',') AS f FROM trip_lines
),
trips AS (
  SELECT source_file, line_no, line, len(f) AS n_fields,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
    CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
    CASE WHEN regexp_full_match(f[6], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[6] AS DOUBLE) END AS pickup_lon,
    CASE WHEN regexp_full_match(f[7], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[7] AS DOUBLE) END AS pickup_lat,
    CASE WHEN regexp_full_match(f[10], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[10] AS DOUBLE) END AS dropoff_lon,
    CASE WHEN regexp_full_match(f[11], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST(f[11] AS DOUBLE) END AS dropoff_lat
  FROM trip_split
  WHERE line <> '' AND NOT starts_with(line, 'VendorID')
)"""

ENRICHED_CTE = HOURLY_CTE + "," + TRIPS_CTE + r""",
enriched AS (
  SELECT t.*, CAST(year(t.pickup_ts) AS INTEGER) AS year, CAST(month(t.pickup_ts) AS INTEGER) AS month,
    CAST(day(t.pickup_ts) AS INTEGER) AS day, CAST(hour(t.pickup_ts) AS INTEGER) AS hour,
    h.source_file AS obs_source_file, h.line_no AS obs_line_no, h.weather, h.temp_f, h.temp_band
  FROM trips t JOIN hourly h
    ON year(t.pickup_ts) = h.year AND month(t.pickup_ts) = h.month
   AND day(t.pickup_ts) = h.day AND hour(t.pickup_ts) = h.hour
  WHERE t.pickup_ts IS NOT NULL
),
clean AS (
  SELECT source_file, line_no, month,
    CAST(isodow(make_date(year, month, day)) - 1 AS INTEGER) AS weekday,
    CAST(floor(hour / 4) AS INTEGER) AS hour_band, weather, temp_band,
    pickup_lat, pickup_lon, dropoff_lat, dropoff_lon
  FROM enriched
  WHERE n_fields >= 11
    AND pickup_lat BETWEEN 40.5e0 AND 40.91e0 AND pickup_lon BETWEEN -74.26e0 AND -73.69e0
    AND dropoff_lat BETWEEN 40.5e0 AND 40.91e0 AND dropoff_lon BETWEEN -74.26e0 AND -73.69e0
    AND temp_f IS NOT NULL
)"""

GRID_CTE = ENRICHED_CTE + r""",
extent AS (
  SELECT min(least(pickup_lat, dropoff_lat)) AS min_latitude,
         max(greatest(pickup_lat, dropoff_lat)) AS max_latitude,
         min(least(pickup_lon, dropoff_lon)) AS min_longitude,
         max(greatest(pickup_lon, dropoff_lon)) AS max_longitude
  FROM clean
),
sized AS (
  SELECT *,
    greatest(CAST(floor(6371000.0 * (2 * atan2(sqrt(least(1.0,
        sin(radians(max_latitude - min_latitude) / 2) * sin(radians(max_latitude - min_latitude) / 2))),
        sqrt(1 - least(1.0, sin(radians(max_latitude - min_latitude) / 2)
                               * sin(radians(max_latitude - min_latitude) / 2))))) / 100.0) AS BIGINT), 1)
      AS nbins_latitude,
    greatest(CAST(floor(6371000.0 * (2 * atan2(sqrt(least(1.0,
        sin(radians(max_longitude - min_longitude) / 2) * sin(radians(max_longitude - min_longitude) / 2))),
        sqrt(1 - least(1.0, sin(radians(max_longitude - min_longitude) / 2)
                               * sin(radians(max_longitude - min_longitude) / 2))))) / 100.0) AS BIGINT), 1)
      AS nbins_longitude
  FROM extent WHERE min_latitude IS NOT NULL
),
grid AS (
  SELECT min_longitude, max_longitude, min_latitude, max_latitude, nbins_latitude, nbins_longitude,
    (max_latitude - min_latitude) / nbins_latitude AS size_bin_latitude,
    (max_longitude - min_longitude) / nbins_longitude AS size_bin_longitude
  FROM sized
)"""

CUBE_CTE = GRID_CTE + r""",
points AS (
  SELECT month, weekday, hour_band, weather, temp_band, 'pickup' AS endpoint,
         pickup_lat AS lat, pickup_lon AS lon FROM clean
  UNION ALL
  SELECT month, weekday, hour_band, weather, temp_band, 'dropoff' AS endpoint,
         dropoff_lat AS lat, dropoff_lon AS lon FROM clean
),
cube AS (
  SELECT month, weekday, hour_band, weather, temp_band, endpoint,
    CAST(CASE WHEN g.size_bin_latitude = 0 THEN 0
              ELSE floor((lat - g.min_latitude) / g.size_bin_latitude) END AS BIGINT) AS bin_lat,
    CAST(CASE WHEN g.size_bin_longitude = 0 THEN 0
              ELSE floor((lon - g.min_longitude) / g.size_bin_longitude) END AS BIGINT) AS bin_lon,
    CAST(count(*) AS BIGINT) AS n
  FROM points, grid g
  GROUP BY ALL
)"""

HOURLY_WEATHER_SQL = "WITH " + HOURLY_CTE + "\nSELECT * FROM hourly"

ENRICHED_TRIPS_SQL = (
    "WITH " + ENRICHED_CTE + "\nSELECT source_file, line_no, year, month, day, hour, "
    "obs_source_file, obs_line_no FROM enriched"
)

CLEAN_TRIP_POINTS_SQL = "WITH " + ENRICHED_CTE + "\nSELECT * FROM clean"

CUBE_GRID_SQL = "WITH " + GRID_CTE + "\nSELECT * FROM grid"

HEATMAP_CUBE_SQL = "WITH " + CUBE_CTE + "\nSELECT * FROM cube"

RAIN_DROPOFF_HEATMAP_SQL = "WITH " + CUBE_CTE + r""",
placed AS (
  SELECT least(bin_lat, g.nbins_latitude - 1) AS bin_lat,
         least(bin_lon, g.nbins_longitude - 1) AS bin_lon, n
  FROM cube, grid g WHERE endpoint = 'dropoff' AND weather = 'Rain'
)
SELECT bin_lat, bin_lon,
  (g.min_latitude + g.size_bin_latitude / 2) + g.size_bin_latitude * bin_lat AS latitude,
  (g.min_longitude + g.size_bin_longitude / 2) + g.size_bin_longitude * bin_lon AS longitude,
  CAST(sum(n) AS BIGINT) AS weight
FROM placed, grid g
GROUP BY bin_lat, bin_lon, g.min_latitude, g.size_bin_latitude, g.min_longitude, g.size_bin_longitude
HAVING sum(n) > 0"""

SELECTION_TOTALS_SQL = "WITH " + CUBE_CTE + r""",
sel AS (
  SELECT DISTINCT ON (selection_id) * FROM selections
),
matches AS (
  SELECT s.selection_id, c.month, c.weekday, c.hour_band, c.weather, c.temp_band, c.endpoint, c.n
  FROM sel s JOIN cube c
    ON (s.endpoint IS NULL OR s.endpoint = c.endpoint)
   AND (coalesce(len(s.months), 0) = 0 OR list_contains(s.months, c.month))
   AND (coalesce(len(s.weekdays), 0) = 0 OR list_contains(s.weekdays, c.weekday))
   AND (coalesce(len(s.hour_bands), 0) = 0 OR list_contains(s.hour_bands, c.hour_band))
   AND (coalesce(len(s.temp_bands), 0) = 0 OR list_contains(s.temp_bands, c.temp_band))
   AND (coalesce(len(s.weathers), 0) = 0 OR list_contains(
          list_transform(s.weathers, lambda w: lower(regexp_replace(w, '^\s+|\s+$', '', 'g'))), lower(c.weather)))
)
SELECT s.selection_id,
  CAST(coalesce(sum(m.n), 0) AS BIGINT) AS total,
  format('{:,}', CAST(coalesce(sum(m.n), 0) AS BIGINT)) AS total_text,
  CAST(count(DISTINCT CASE WHEN m.selection_id IS NOT NULL
    THEN (m.month, m.weekday, m.hour_band, m.weather, m.temp_band, m.endpoint) END) AS BIGINT) AS n_slices
FROM sel s LEFT JOIN matches m ON s.selection_id = m.selection_id
GROUP BY s.selection_id"""

TRIP_REJECT_SUMMARY_SQL = "WITH " + HOURLY_CTE + "," + TRIPS_CTE.replace(
    "  WHERE line <> '' AND NOT starts_with(line, 'VendorID')\n", ""
) + r""",
judged AS (
  SELECT CASE
    WHEN starts_with(t.line, 'VendorID') THEN 'header'
    WHEN t.line = '' THEN 'empty'
    WHEN t.n_fields < 11 THEN 'short'
    WHEN t.pickup_ts IS NULL THEN 'bad_pickup_time'
    WHEN t.pickup_lat IS NULL OR t.pickup_lon IS NULL OR t.dropoff_lat IS NULL OR t.dropoff_lon IS NULL
      THEN 'bad_coordinate'
    WHEN NOT (t.pickup_lat BETWEEN 40.5e0 AND 40.91e0 AND t.pickup_lon BETWEEN -74.26e0 AND -73.69e0
          AND t.dropoff_lat BETWEEN 40.5e0 AND 40.91e0 AND t.dropoff_lon BETWEEN -74.26e0 AND -73.69e0)
      THEN 'outside_box'
    WHEN h.line_no IS NULL THEN 'no_weather'
    WHEN h.temp_f IS NULL THEN 'no_temperature'
    ELSE 'clean' END AS outcome
  FROM trips t LEFT JOIN hourly h
    ON year(t.pickup_ts) = h.year AND month(t.pickup_ts) = h.month
   AND day(t.pickup_ts) = h.day AND hour(t.pickup_ts) = h.hour
),
outcomes(outcome) AS (
  VALUES ('header'), ('clean'), ('empty'), ('short'), ('bad_pickup_time'), ('bad_coordinate'),
         ('outside_box'), ('no_weather'), ('no_temperature')
)
SELECT o.outcome, CAST(count(j.outcome) AS BIGINT) AS n_lines
FROM outcomes o LEFT JOIN judged j ON o.outcome = j.outcome
GROUP BY o.outcome"""

REFERENCE_SQL = {
    "hourly_weather": HOURLY_WEATHER_SQL,
    "enrich_trips_with_weather": ENRICHED_TRIPS_SQL,
    "clean_trip_points": CLEAN_TRIP_POINTS_SQL,
    "cube_grid": CUBE_GRID_SQL,
    "build_heatmap_cube": HEATMAP_CUBE_SQL,
    "rain_dropoff_heatmap": RAIN_DROPOFF_HEATMAP_SQL,
    "selection_totals": SELECTION_TOTALS_SQL,
    "trip_reject_summary": TRIP_REJECT_SUMMARY_SQL,
}

_DECIMAL = r"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)'"
_INTEGER = r"'[+-]?[0-9]+'"
_TS = r"'[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"

PARSED_TRIP_LINES_SQL = f"""
WITH s AS (
  SELECT source_file, line_no, string_split(line, ',') AS f FROM trip_lines
  WHERE line <> '' AND NOT starts_with(line, 'VendorID')
)
SELECT source_file, line_no,
  CASE WHEN regexp_full_match(f[1], {_INTEGER}) THEN TRY_CAST(f[1] AS INTEGER) END AS vendor_id,
  CASE WHEN regexp_full_match(f[2], {_TS}) THEN try_strptime(f[2], '%Y-%m-%d %H:%M:%S') END AS pickup_ts,
  CASE WHEN regexp_full_match(f[3], {_TS}) THEN try_strptime(f[3], '%Y-%m-%d %H:%M:%S') END AS dropoff_ts,
  CASE WHEN regexp_full_match(f[4], {_INTEGER}) THEN TRY_CAST(f[4] AS INTEGER) END AS passenger_count,
  CASE WHEN regexp_full_match(f[5], {_DECIMAL}) THEN TRY_CAST(f[5] AS DOUBLE) END AS trip_distance,
  CASE WHEN regexp_full_match(f[6], {_DECIMAL}) THEN TRY_CAST(f[6] AS DOUBLE) END AS pickup_lon,
  CASE WHEN regexp_full_match(f[7], {_DECIMAL}) THEN TRY_CAST(f[7] AS DOUBLE) END AS pickup_lat,
  CASE WHEN regexp_full_match(f[8], {_INTEGER}) THEN TRY_CAST(f[8] AS INTEGER) END AS rate_code_id,
  nullif(f[9], '') AS store_and_fwd_flag,
  CASE WHEN regexp_full_match(f[10], {_DECIMAL}) THEN TRY_CAST(f[10] AS DOUBLE) END AS dropoff_lon,
  CASE WHEN regexp_full_match(f[11], {_DECIMAL}) THEN TRY_CAST(f[11] AS DOUBLE) END AS dropoff_lat,
  CASE WHEN regexp_full_match(f[12], {_INTEGER}) THEN TRY_CAST(f[12] AS INTEGER) END AS payment_type,
  CASE WHEN regexp_full_match(f[13], {_DECIMAL}) THEN TRY_CAST(f[13] AS DECIMAL(10, 2)) END AS fare_amount,
  CASE WHEN regexp_full_match(f[19], {_DECIMAL}) THEN TRY_CAST(f[19] AS DECIMAL(10, 2)) END AS total_amount
FROM s"""

PARSED_WEATHER_LINES_SQL = "WITH " + OBSERVATIONS_CTE + f""",
extra AS (
  SELECT source_file, line_no,
    CASE WHEN regexp_full_match(tok[23], {_INTEGER}) THEN TRY_CAST(tok[23] AS INTEGER) END AS dew_point_f,
    CASE WHEN regexp_full_match(tok[29], {_DECIMAL}) THEN TRY_CAST(tok[29] AS DOUBLE) END AS pcp01
  FROM obs_tokens
)
SELECT o.source_file, o.line_no, usaf, wban, obs_ts, mw1, mw2, mw3, mw4, aw1, aw2, aw3, aw4,
  temp_f, dew_point_f, pcp01
FROM observations o JOIN extra e ON o.source_file = e.source_file AND o.line_no = e.line_no"""

DUPLICATE_TRIP_LINES_SQL = r"""
WITH d AS (
  SELECT * FROM trip_lines WHERE line <> '' AND NOT starts_with(line, 'VendorID')
)
SELECT line, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS n_files,
  arg_min(source_file, (loaded_at, source_file, line_no)) AS first_source_file,
  arg_min(line_no, (loaded_at, source_file, line_no)) AS first_line_no
FROM d GROUP BY line HAVING count(*) >= 2"""

LATE_TRIP_LINES_SQL = f"""
WITH p AS ({PARSED_TRIP_LINES_SQL}),
m AS (
  SELECT source_file, line_no, pickup_ts,
    nullif(regexp_extract(source_file, 'yellow_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1), '') AS file_month
  FROM p WHERE pickup_ts IS NOT NULL
)
SELECT source_file, line_no, pickup_ts, file_month,
  CAST(CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER)
       - (year(pickup_ts) * 12 + month(pickup_ts)) AS INTEGER) AS months_late
FROM m
WHERE CAST(substr(file_month, 1, 4) AS INTEGER) * 12 + CAST(substr(file_month, 6, 2) AS INTEGER)
      - (year(pickup_ts) * 12 + month(pickup_ts)) >= 1"""

REFERENCE_SQL.update({
    "parse_trip_lines": PARSED_TRIP_LINES_SQL,
    "parse_weather_lines": PARSED_WEATHER_LINES_SQL,
    "duplicate_trip_lines": DUPLICATE_TRIP_LINES_SQL,
    "late_trip_lines": LATE_TRIP_LINES_SQL,
})

VALIDATE_WEATHER_LINES_SQL = r"""
WITH t AS (
  SELECT source_file, line_no, line, regexp_extract_all(line, '[^ \t]+') AS tok FROM weather_lines
),
judged AS (
  SELECT source_file, line_no, line, CASE
    WHEN len(tok) < 3 THEN 'short'
    WHEN NOT regexp_full_match(tok[3], '[0-9]{12}') OR try_strptime(tok[3], '%Y%m%d%H%M') IS NULL
      THEN 'bad_time'
    WHEN len(tok) < 22 OR NOT regexp_full_match(tok[22], '[+-]?[0-9]+') OR TRY_CAST(tok[22] AS INTEGER) IS NULL
      THEN 'no_temperature'
    END AS reason
  FROM t WHERE coalesce(tok[1], '') <> 'USAF'
)
SELECT source_file, line_no, reason, line FROM judged WHERE reason IS NOT NULL"""

OBSERVATION_CHOICE_AUDIT_SQL = "WITH " + HOURLY_CTE + r"""
SELECT r.year, r.month, r.day, r.hour,
  CAST(count(*) AS BIGINT) AS n_obs, CAST(count(DISTINCT r.usaf) AS BIGINT) AS n_stations,
  h.usaf AS kept_usaf, h.obs_ts AS kept_obs_ts, h.temp_f IS NOT NULL AS kept_has_temp,
  bool_or(r.temp_f IS NOT NULL) AS any_has_temp, bool_or(r.weather <> h.weather) AS weather_disagrees
FROM obs_ranked r JOIN hourly h
  ON r.year = h.year AND r.month = h.month AND r.day = h.day AND r.hour = h.hour
GROUP BY r.year, r.month, r.day, r.hour, h.usaf, h.obs_ts, h.temp_f"""

REFERENCE_SQL.update({
    "validate_weather_lines": VALIDATE_WEATHER_LINES_SQL,
    "observation_choice_audit": OBSERVATION_CHOICE_AUDIT_SQL,
})

HOURLY_TRIP_WEATHER_SERIES_SQL = "WITH " + ENRICHED_CTE + r""",
per_hour AS (
  SELECT year, month, day, hour, count(*) AS n_trips FROM enriched GROUP BY ALL
),
clean_keyed AS (
  SELECT e.year, e.month, e.day, e.hour, count(*) AS n_clean
  FROM enriched e JOIN clean c ON e.source_file = c.source_file AND e.line_no = c.line_no
  GROUP BY ALL
)
SELECT h.year, h.month, h.day, h.hour, h.weather, h.temp_f,
  CAST(coalesce(p.n_trips, 0) AS BIGINT) AS n_trips, CAST(coalesce(c.n_clean, 0) AS BIGINT) AS n_clean
FROM hourly h
LEFT JOIN per_hour p ON h.year = p.year AND h.month = p.month AND h.day = p.day AND h.hour = p.hour
LEFT JOIN clean_keyed c ON h.year = c.year AND h.month = c.month AND h.day = c.day AND h.hour = c.hour"""

WEEKDAY_HOUR_PROFILE_SQL = "WITH " + ENRICHED_CTE + r"""
SELECT CAST(isodow(make_date(year, month, day)) - 1 AS INTEGER) AS weekday, hour,
  CAST(count(*) AS BIGINT) AS n_trips,
  CAST(count(*) FILTER (WHERE weather <> 'NoPrecipitation') AS BIGINT) AS n_wet
FROM enriched GROUP BY ALL"""

REFERENCE_SQL.update({
    "hourly_trip_weather_series": HOURLY_TRIP_WEATHER_SERIES_SQL,
    "weekday_hour_profile": WEEKDAY_HOUR_PROFILE_SQL,
})

CUBE_SLICE_SUMMARY_SQL = "WITH " + CUBE_CTE + r"""
SELECT month, weekday, hour_band, weather, temp_band, endpoint,
  CAST(count(*) AS BIGINT) AS n_cells, CAST(sum(n) AS BIGINT) AS n_points, CAST(max(n) AS BIGINT) AS max_cell_n
FROM cube GROUP BY ALL"""

OD_CELL_FLOWS_SQL = "WITH " + GRID_CTE + r"""
SELECT
  least(CAST(floor((pickup_lat - g.min_latitude) / g.size_bin_latitude) AS BIGINT), g.nbins_latitude - 1) AS from_lat,
  least(CAST(floor((pickup_lon - g.min_longitude) / g.size_bin_longitude) AS BIGINT), g.nbins_longitude - 1) AS from_lon,
  least(CAST(floor((dropoff_lat - g.min_latitude) / g.size_bin_latitude) AS BIGINT), g.nbins_latitude - 1) AS to_lat,
  least(CAST(floor((dropoff_lon - g.min_longitude) / g.size_bin_longitude) AS BIGINT), g.nbins_longitude - 1) AS to_lon,
  CAST(count(*) AS BIGINT) AS n_trips
FROM clean, grid g GROUP BY ALL"""

TOP_CELLS_BY_MONTH_SQL = "WITH " + CUBE_CTE + r""",
w AS (
  SELECT month, endpoint, least(bin_lat, g.nbins_latitude - 1) AS bin_lat,
    least(bin_lon, g.nbins_longitude - 1) AS bin_lon, CAST(sum(n) AS BIGINT) AS weight
  FROM cube, grid g GROUP BY ALL
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY month, endpoint
                                    ORDER BY weight DESC, bin_lat, bin_lon) AS INTEGER) AS rank
  FROM w
)
SELECT month, endpoint, rank, bin_lat, bin_lon, weight FROM r WHERE rank <= 5"""

TRIP_DISTANCE_HAVERSINE_SQL = "WITH " + TRIPS_CTE + r"""
SELECT source_file, line_no,
  6371000.0 * (2 * atan2(
    sqrt(least(1.0, sin(radians(dropoff_lat - pickup_lat) / 2) * sin(radians(dropoff_lat - pickup_lat) / 2)
      + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
        * sin(radians(dropoff_lon - pickup_lon) / 2) * sin(radians(dropoff_lon - pickup_lon) / 2))),
    sqrt(1 - least(1.0, sin(radians(dropoff_lat - pickup_lat) / 2) * sin(radians(dropoff_lat - pickup_lat) / 2)
      + cos(radians(pickup_lat)) * cos(radians(dropoff_lat))
        * sin(radians(dropoff_lon - pickup_lon) / 2) * sin(radians(dropoff_lon - pickup_lon) / 2))))) AS distance_m,
  trip_distance
FROM trips
WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL AND dropoff_lat IS NOT NULL AND dropoff_lon IS NOT NULL"""

REFERENCE_SQL.update({
    "cube_slice_summary": CUBE_SLICE_SUMMARY_SQL,
    "od_cell_flows": OD_CELL_FLOWS_SQL,
    "top_cells_by_month": TOP_CELLS_BY_MONTH_SQL,
    "trip_distance_haversine": TRIP_DISTANCE_HAVERSINE_SQL,
})

POPULAR_SELECTION_VALUES_SQL = r"""
WITH sel AS (SELECT DISTINCT ON (selection_id) * FROM selections),
classes(name) AS (
  VALUES ('NoPrecipitation'), ('Drizzle'), ('Rain'), ('SolidPrecipitation'), ('ShoweryPrecipitation')
),
chosen AS (
  SELECT DISTINCT selection_id, 'endpoint' AS dimension, endpoint AS value FROM sel WHERE endpoint IS NOT NULL
  UNION ALL SELECT DISTINCT selection_id, 'month', CAST(unnest(months) AS VARCHAR) FROM sel
  UNION ALL SELECT DISTINCT selection_id, 'weekday', CAST(unnest(weekdays) AS VARCHAR) FROM sel
  UNION ALL SELECT DISTINCT selection_id, 'hour_band', CAST(unnest(hour_bands) AS VARCHAR) FROM sel
  UNION ALL SELECT DISTINCT selection_id, 'temp_band', CAST(unnest(temp_bands) AS VARCHAR) FROM sel
  UNION ALL
  SELECT DISTINCT w.selection_id, 'weather', coalesce(c.name, w.trimmed)
  FROM (SELECT selection_id, regexp_replace(unnest(weathers), '^\s+|\s+$', '', 'g') AS trimmed FROM sel) w
  LEFT JOIN classes c ON lower(c.name) = lower(w.trimmed)
)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS n_selections
FROM chosen WHERE value IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL["popular_selection_values"] = POPULAR_SELECTION_VALUES_SQL

SESSION_ACTIVITY_SQL = r"""
WITH sel AS (SELECT DISTINCT ON (selection_id) * FROM selections),
keyed AS (
  SELECT *,
    to_json({
      'e': endpoint,
      'm': list_sort(list_distinct(coalesce(months, []))),
      'w': list_sort(list_distinct(coalesce(weekdays, []))),
      'h': list_sort(list_distinct(coalesce(hour_bands, []))),
      'x': list_sort(list_distinct(list_transform(coalesce(weathers, []),
                       lambda v: lower(regexp_replace(v, '^\s+|\s+$', '', 'g'))))),
      't': list_sort(list_distinct(coalesce(temp_bands, [])))
    }) AS filters
  FROM sel
)
SELECT session_id, CAST(count(*) AS BIGINT) AS n_requests,
  CAST(count(*) FILTER (WHERE panel = 1) AS BIGINT) AS n_left,
  CAST(count(*) FILTER (WHERE panel = 2) AS BIGINT) AS n_right,
  min(requested_at) AS first_at, max(requested_at) AS last_at,
  CAST(count(DISTINCT filters) AS BIGINT) AS n_distinct_filters
FROM keyed GROUP BY session_id"""

REFERENCE_SQL["session_activity"] = SESSION_ACTIVITY_SQL

STRICT_INPUT_CHECK_SQL = f"""
WITH t AS (
  SELECT source_file, line_no, string_split(line, ',') AS f FROM trip_lines
  WHERE line <> '' AND NOT starts_with(line, 'VendorID')
),
trip_problems AS (
  SELECT 'trip_lines' AS table_name, source_file, line_no, CASE
    WHEN NOT coalesce(regexp_full_match(f[2], {_TS}), false) OR try_strptime(f[2], '%Y-%m-%d %H:%M:%S') IS NULL
      THEN 'trip_time'
    WHEN NOT coalesce(regexp_full_match(f[6], {_DECIMAL}), false) OR NOT coalesce(regexp_full_match(f[7], {_DECIMAL}), false)
      OR NOT coalesce(regexp_full_match(f[10], {_DECIMAL}), false) OR NOT coalesce(regexp_full_match(f[11], {_DECIMAL}), false)
      THEN 'trip_coordinate' END AS problem
  FROM t
),
w AS (
  SELECT source_file, line_no, regexp_extract_all(line, '[^ \\t]+') AS tok FROM weather_lines
),
weather_problems AS (
  SELECT 'weather_lines' AS table_name, source_file, line_no, CASE
    WHEN NOT coalesce(regexp_full_match(tok[3], '[0-9]{{12}}'), false) OR try_strptime(tok[3], '%Y%m%d%H%M') IS NULL
      THEN 'weather_time'
    WHEN len(list_filter([tok[13], tok[14], tok[15], tok[16], tok[17], tok[18], tok[19], tok[20], tok[22]],
                         lambda x: x IS NOT NULL AND NOT starts_with(x, '*') AND NOT regexp_full_match(x, {_INTEGER}))) > 0
      THEN 'weather_number' END AS problem
  FROM w WHERE len(tok) >= 1 AND tok[1] <> 'USAF'
)
SELECT * FROM trip_problems WHERE problem IS NOT NULL
UNION ALL
SELECT * FROM weather_problems WHERE problem IS NOT NULL"""

TRIPS_PER_HOUR_BY_WEATHER_SQL = "WITH series AS (" + HOURLY_TRIP_WEATHER_SERIES_SQL + r""")
SELECT weather, CAST(floor(hour / 4) AS INTEGER) AS hour_band, CAST(count(*) AS BIGINT) AS n_hours,
  CAST(sum(n_trips) AS BIGINT) AS n_trips, sum(n_trips) / count(*) AS trips_per_hour
FROM series GROUP BY ALL"""

DISTANCE_BY_WEATHER_SQL = "WITH " + ENRICHED_CTE + r""",
d AS (
  SELECT c.weather, e.trip_distance,
    6371000.0 * (2 * atan2(
      sqrt(least(1.0, sin(radians(c.dropoff_lat - c.pickup_lat) / 2) * sin(radians(c.dropoff_lat - c.pickup_lat) / 2)
        + cos(radians(c.pickup_lat)) * cos(radians(c.dropoff_lat))
          * sin(radians(c.dropoff_lon - c.pickup_lon) / 2) * sin(radians(c.dropoff_lon - c.pickup_lon) / 2))),
      sqrt(1 - least(1.0, sin(radians(c.dropoff_lat - c.pickup_lat) / 2) * sin(radians(c.dropoff_lat - c.pickup_lat) / 2)
        + cos(radians(c.pickup_lat)) * cos(radians(c.dropoff_lat))
          * sin(radians(c.dropoff_lon - c.pickup_lon) / 2) * sin(radians(c.dropoff_lon - c.pickup_lon) / 2))))) AS distance_m
  FROM clean c JOIN enriched e ON c.source_file = e.source_file AND c.line_no = e.line_no
)
SELECT weather, CAST(count(*) AS BIGINT) AS n_trips, avg(distance_m) AS mean_distance_m,
  avg(trip_distance) AS mean_reported_miles
FROM d GROUP BY weather"""

REFERENCE_SQL.update({
    "strict_input_check": STRICT_INPUT_CHECK_SQL,
    "trips_per_hour_by_weather": TRIPS_PER_HOUR_BY_WEATHER_SQL,
    "distance_by_weather": DISTANCE_BY_WEATHER_SQL,
})

QUARANTINE_TRIP_LINES_SQL = TRIP_REJECT_SUMMARY_SQL.split("),\noutcomes(outcome) AS")[0].replace(
    "  SELECT CASE\n    WHEN starts_with(t.line, 'VendorID') THEN 'header'",
    "  SELECT t.source_file, t.line_no, t.line, CASE\n    WHEN starts_with(t.line, 'VendorID') THEN 'header'",
) + r""")
SELECT source_file, line_no, outcome AS reason, line FROM judged
WHERE outcome NOT IN ('header', 'clean')"""

SELECTION_HEATMAPS_SQL = "WITH " + CUBE_CTE + r""",
sel AS (SELECT DISTINCT ON (selection_id) * FROM selections),
matched AS (
  SELECT s.selection_id, least(c.bin_lat, g.nbins_latitude - 1) AS bin_lat,
    least(c.bin_lon, g.nbins_longitude - 1) AS bin_lon, c.n
  FROM sel s JOIN cube c
    ON (s.endpoint IS NULL OR s.endpoint = c.endpoint)
   AND (coalesce(len(s.months), 0) = 0 OR list_contains(s.months, c.month))
   AND (coalesce(len(s.weekdays), 0) = 0 OR list_contains(s.weekdays, c.weekday))
   AND (coalesce(len(s.hour_bands), 0) = 0 OR list_contains(s.hour_bands, c.hour_band))
   AND (coalesce(len(s.temp_bands), 0) = 0 OR list_contains(s.temp_bands, c.temp_band))
   AND (coalesce(len(s.weathers), 0) = 0 OR list_contains(
          list_transform(s.weathers, lambda w: lower(regexp_replace(w, '^\s+|\s+$', '', 'g'))), lower(c.weather)))
  , grid g
)
SELECT m.selection_id, m.bin_lat, m.bin_lon,
  (g.min_latitude + g.size_bin_latitude / 2) + g.size_bin_latitude * m.bin_lat AS latitude,
  (g.min_longitude + g.size_bin_longitude / 2) + g.size_bin_longitude * m.bin_lon AS longitude,
  CAST(sum(m.n) AS BIGINT) AS weight
FROM matched m, grid g
GROUP BY m.selection_id, m.bin_lat, m.bin_lon, g.min_latitude, g.size_bin_latitude,
  g.min_longitude, g.size_bin_longitude
HAVING sum(m.n) > 0"""

REFERENCE_SQL.update({
    "quarantine_trip_lines": QUARANTINE_TRIP_LINES_SQL,
    "selection_heatmaps": SELECTION_HEATMAPS_SQL,
})

WET_DRY_CELL_SHIFT_SQL = "WITH " + CUBE_CTE + r""",
cells AS (
  SELECT endpoint, least(bin_lat, g.nbins_latitude - 1) AS bin_lat,
    least(bin_lon, g.nbins_longitude - 1) AS bin_lon,
    CAST(sum(CASE WHEN weather <> 'NoPrecipitation' THEN n ELSE 0 END) AS BIGINT) AS wet_n,
    CAST(sum(CASE WHEN weather = 'NoPrecipitation' THEN n ELSE 0 END) AS BIGINT) AS dry_n
  FROM cube, grid g GROUP BY ALL
),
totals AS (SELECT endpoint, sum(wet_n) AS wt, sum(dry_n) AS dt FROM cells GROUP BY endpoint)
SELECT c.endpoint, bin_lat, bin_lon, wet_n, dry_n,
  CASE WHEN wt > 0 THEN wet_n / wt ELSE 0.0 END AS share_wet,
  CASE WHEN dt > 0 THEN dry_n / dt ELSE 0.0 END AS share_dry,
  (CASE WHEN wt > 0 THEN wet_n / wt ELSE 0.0 END) - (CASE WHEN dt > 0 THEN dry_n / dt ELSE 0.0 END) AS shift
FROM cells c JOIN totals t ON c.endpoint = t.endpoint
WHERE wet_n + dry_n > 0"""

REFERENCE_SQL["wet_dry_cell_shift"] = WET_DRY_CELL_SHIFT_SQL

MISSING_WEATHER_HOURS_SQL = "WITH " + HOURLY_CTE + "," + TRIPS_CTE + r""",
lost AS (
  SELECT CAST(year(t.pickup_ts) AS INTEGER) AS year, CAST(month(t.pickup_ts) AS INTEGER) AS month,
    CAST(day(t.pickup_ts) AS INTEGER) AS day, CAST(hour(t.pickup_ts) AS INTEGER) AS hour
  FROM trips t LEFT JOIN hourly h
    ON year(t.pickup_ts) = h.year AND month(t.pickup_ts) = h.month
   AND day(t.pickup_ts) = h.day AND hour(t.pickup_ts) = h.hour
  WHERE t.pickup_ts IS NOT NULL AND h.line_no IS NULL
)
SELECT year, month, day, hour, CAST(count(*) AS BIGINT) AS n_trips,
  timezone('America/New_York', timezone('America/New_York', make_timestamp(year, month, day, hour, 0, 0)))
    <> make_timestamp(year, month, day, hour, 0, 0) AS in_dst_gap
FROM lost GROUP BY year, month, day, hour"""

REFERENCE_SQL["missing_weather_hours"] = MISSING_WEATHER_HOURS_SQL

DST_TRIP_ANOMALIES_SQL = "WITH " + HOURLY_CTE + "," + TRIPS_CTE + r""",
timed AS (
  SELECT t.pickup_ts, h.line_no AS obs_line_no,
    timezone('America/New_York', t.pickup_ts) AS u
  FROM trips t LEFT JOIN hourly h
    ON year(t.pickup_ts) = h.year AND month(t.pickup_ts) = h.month
   AND day(t.pickup_ts) = h.day AND hour(t.pickup_ts) = h.hour
  WHERE t.pickup_ts IS NOT NULL
),
flagged AS (
  SELECT CAST(pickup_ts AS DATE) AS pickup_date, obs_line_no, CASE
    WHEN timezone('America/New_York', u) <> pickup_ts THEN 'gap'
    WHEN timezone('America/New_York', u + INTERVAL 1 HOUR) = pickup_ts
      OR timezone('America/New_York', u - INTERVAL 1 HOUR) = pickup_ts THEN 'overlap'
    END AS kind
  FROM timed
)
SELECT pickup_date, kind, CAST(count(*) AS BIGINT) AS n_trips,
  CAST(count(obs_line_no) AS BIGINT) AS n_enriched
FROM flagged WHERE kind IS NOT NULL GROUP BY ALL"""

REFERENCE_SQL["dst_trip_anomalies"] = DST_TRIP_ANOMALIES_SQL

STATION_COVERAGE_SQL = "WITH " + HOURLY_CTE + r""",
per_station AS (
  SELECT usaf, CAST(count(*) AS BIGINT) AS n_reports,
    CAST(count(DISTINCT (year, month, day, hour)) AS BIGINT) AS n_hours,
    CAST(count(*) FILTER (WHERE temp_f IS NULL) AS BIGINT) AS n_no_temp,
    min(obs_ts) AS first_obs_ts, max(obs_ts) AS last_obs_ts
  FROM obs_ranked GROUP BY usaf
),
kept AS (SELECT usaf, count(*) AS n_kept FROM hourly GROUP BY usaf)
SELECT p.usaf, n_reports, n_hours, CAST(coalesce(n_kept, 0) AS BIGINT) AS n_kept, n_no_temp,
  first_obs_ts, last_obs_ts
FROM per_station p LEFT JOIN kept k ON p.usaf = k.usaf"""

REFERENCE_SQL["station_coverage"] = STATION_COVERAGE_SQL
