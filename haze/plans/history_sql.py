"""What the history-reply and place jobs return, stated in DuckDB SQL.

Each constant is a complete query over the tables ``responses``,
``gazetteer`` and ``catalogs``, registered as views under their own names.
The tests compare each job with its query.
"""

from haze.plans.readings_sql import alert_select, key_text


def _number(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(item, {path}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN json_extract(item, {path})::DOUBLE END")


def _usable(country: str, city: str) -> str:
    return (f"{country} IS NOT NULL AND {country} <> '' AND {city} IS NOT NULL AND {city} <> ''")


# Distinct fetches with their reject reason; accepted ones exploded into records.
SPLIT_CTES = """
fetches AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, country, city, latitude, longitude,
         make_timestamp(epoch_us(fetched_at)) AS fetched_at, status, attempts, body, error
  FROM responses
),
outcomes AS (
  SELECT *, CASE
      WHEN latitude IS NULL OR longitude IS NULL THEN 'unresolved'
      WHEN status IS NULL THEN 'no_reply'
      WHEN status <> 200 THEN 'http_' || status
      WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'bad_body'
      WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
      WHEN json_array_length(body, '$.data') = 0 THEN 'empty_data'
    END AS reject_reason
  FROM fetches
),
accepted AS (SELECT * FROM outcomes WHERE reject_reason IS NULL)"""

HISTORY_CTES = f"""{SPLIT_CTES},
items AS (
  SELECT fetch_id, country, city, latitude, longitude, fetched_at,
         unnest(json_extract(body, '$.data[*]')) AS item,
         (generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1)::INTEGER AS pos
  FROM accepted
),
history AS (
  SELECT fetch_id, country, city, latitude, longitude, fetched_at, pos,
         CASE WHEN isfinite({_number('ts')})
              THEN make_timestamp(round({_number('ts')} * 1000000)::BIGINT) END AS record_time,
         CASE WHEN json_type(item, '$.aqi') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(item, '$.aqi') AS INTEGER) END AS aqi,
         {_number('pm25')} AS pm25, {_number('pm10')} AS pm10, {_number('co')} AS co,
         {_number('temperature')} AS temperature, {_number('humidity')} AS humidity,
         list_sort(json_keys(item)) AS present
  FROM items
)"""

# Each location's current accepted reply (greatest fetched_at, then fetch_id) and its records.
CURRENT_CTES = f"""{HISTORY_CTES},
keyed_accepted AS (
  SELECT * FROM (
    SELECT *, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM accepted
  ) WHERE {_usable('k_country', 'k_city')}
),
current AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY k_country, k_city
                                 ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM keyed_accepted
  ) WHERE rn = 1
),
current_history AS (
  SELECT c.k_country, c.k_city, h.* FROM current c JOIN history h USING (fetch_id)
),
means AS (
  SELECT fetch_id,
         avg(CASE WHEN NOT isnan(pm10) THEN pm10 END) AS pm10_mean,
         avg(CASE WHEN NOT isnan(co) THEN co END) AS co_mean,
         coalesce(avg(CASE WHEN NOT isnan(temperature) THEN temperature END), 20.0) AS temperature_mean,
         coalesce(avg(CASE WHEN NOT isnan(humidity) THEN humidity END), 50.0) AS humidity_mean,
         bool_or(list_contains(present, 'pm10')) AND bool_or(list_contains(present, 'co')) AS can_forecast,
         count(*)::BIGINT AS records,
         max(pos) AS last_pos
  FROM current_history GROUP BY fetch_id
)"""

HISTORY_COLUMNS = ("fetch_id, country, city, pos, record_time, aqi, pm25, pm10, co, temperature, "
                   "humidity, present")

SPLIT_RESPONSES = f"""WITH {SPLIT_CTES}
SELECT fetch_id, country, city, fetched_at, reject_reason IS NULL AS accepted, reject_reason
FROM outcomes"""

EXPLODE_HISTORY = f"WITH {HISTORY_CTES} SELECT {HISTORY_COLUMNS} FROM history"

ATTACH_COORDINATES = f"WITH {HISTORY_CTES} SELECT {HISTORY_COLUMNS}, latitude, longitude FROM history"

CHECK_COLUMNS = f"""WITH {HISTORY_CTES},
flags AS (
  SELECT fetch_id, bool_or(list_contains(present, 'pm10')) AS has_pm10,
         bool_or(list_contains(present, 'co')) AS has_co,
         bool_or(list_contains(present, 'aqi')) AS has_aqi,
         bool_and(latitude IS NOT NULL AND longitude IS NOT NULL) AS has_coordinates
  FROM history GROUP BY fetch_id
)
SELECT fetch_id, has_pm10, has_co, has_aqi, has_coordinates, has_pm10 AND has_co AS can_forecast,
       has_aqi AS can_alert, has_coordinates AS can_map
FROM flags"""

HEAD_READINGS = f"""WITH {HISTORY_CTES}
SELECT fetch_id, fetched_at AS event_time, pm25, pm10, co, temperature, humidity, city, country, aqi
FROM history WHERE pos = 0"""

FETCH_OUTCOMES = f"""WITH {SPLIT_CTES},
keyed AS (
  SELECT * FROM (
    SELECT *, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM outcomes
  ) WHERE {_usable('k_country', 'k_city')}
)
SELECT k_country AS country, k_city AS city, count(*)::BIGINT AS fetches,
       count(*) FILTER (WHERE reject_reason IS NULL)::BIGINT AS accepted,
       count(*) FILTER (WHERE reject_reason = 'unresolved')::BIGINT AS unresolved,
       count(*) FILTER (WHERE reject_reason = 'no_reply')::BIGINT AS no_reply,
       count(*) FILTER (WHERE reject_reason LIKE 'http\\_%' ESCAPE '\\')::BIGINT AS http_error,
       count(*) FILTER (WHERE reject_reason IN ('bad_body', 'no_data', 'empty_data'))::BIGINT AS bad_reply,
       coalesce(sum(attempts), 0)::BIGINT AS attempts,
       count(*) FILTER (WHERE attempts > 1)::BIGINT AS retried
FROM keyed GROUP BY k_country, k_city"""

FEATURE_MEANS = f"""WITH {CURRENT_CTES}
SELECT c.k_country AS country, c.k_city AS city, c.fetch_id, m.pm10_mean, m.co_mean,
       m.temperature_mean, m.humidity_mean
FROM current c JOIN means m USING (fetch_id)
WHERE m.pm10_mean IS NOT NULL AND m.co_mean IS NOT NULL"""

CURRENT_ALERT_FROM_HISTORY = f"""WITH {CURRENT_CTES}
SELECT k_country AS country, k_city AS city, fetch_id, record_time, aqi, {alert_select('aqi')}
FROM current_history WHERE pos = 0"""

LOCATION_SUMMARY = f"""WITH {CURRENT_CTES}
SELECT c.k_country AS country, c.k_city AS city, c.fetch_id, c.fetched_at, c.latitude, c.longitude,
       m.records, first_h.record_time AS newest_time, last_h.record_time AS oldest_time
FROM current c JOIN means m USING (fetch_id)
JOIN current_history first_h ON first_h.fetch_id = c.fetch_id AND first_h.pos = 0
JOIN current_history last_h ON last_h.fetch_id = c.fetch_id AND last_h.pos = m.last_pos"""

PREVIEW_HISTORY = f"""WITH {CURRENT_CTES}
SELECT k_country AS country, k_city AS city, pos, fetch_id, record_time, aqi, pm25, pm10, co,
       temperature, humidity
FROM current_history WHERE pos < 5"""

AQI_SERIES = f"""WITH {CURRENT_CTES}
SELECT k_country AS country, k_city AS city, pos, aqi FROM current_history"""

LOCATION_DASHBOARD = f"""WITH {CURRENT_CTES}
SELECT c.k_country AS country, c.k_city AS city, c.fetch_id, c.fetched_at, c.latitude, c.longitude,
       m.records, m.can_forecast,
       CASE WHEN m.pm10_mean IS NOT NULL AND m.co_mean IS NOT NULL THEN m.pm10_mean END AS pm10_mean,
       CASE WHEN m.pm10_mean IS NOT NULL AND m.co_mean IS NOT NULL THEN m.co_mean END AS co_mean,
       CASE WHEN m.pm10_mean IS NOT NULL AND m.co_mean IS NOT NULL THEN m.temperature_mean END
         AS temperature_mean,
       CASE WHEN m.pm10_mean IS NOT NULL AND m.co_mean IS NOT NULL THEN m.humidity_mean END
         AS humidity_mean,
       h.aqi, {alert_select('h.aqi')}
FROM current c JOIN means m USING (fetch_id)
JOIN current_history h ON h.fetch_id = c.fetch_id AND h.pos = 0"""

MERGE_HISTORY_SERIES = f"""WITH {HISTORY_CTES},
keyed AS (
  SELECT * FROM (
    SELECT *, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM history
    WHERE record_time IS NOT NULL
  ) WHERE {_usable('k_country', 'k_city')}
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k_country, k_city, record_time
                               ORDER BY fetched_at DESC, fetch_id DESC, pos) AS rn
  FROM keyed
)
SELECT k_country AS country, k_city AS city, record_time, fetch_id, pos, aqi, pm25, pm10, co,
       temperature, humidity
FROM ranked WHERE rn = 1"""

END_TO_END_POINTS_FROM_RESPONSES = f"""WITH {HISTORY_CTES},
heads AS (SELECT * FROM history WHERE pos = 0)
SELECT fetch_id, 'air_quality_data' AS measurement, city, country,
       CASE WHEN isfinite(pm25) THEN TRY_CAST(trunc(pm25) AS BIGINT) END AS pm25,
       CASE WHEN isfinite(pm10) THEN TRY_CAST(trunc(pm10) AS BIGINT) END AS pm10,
       CASE WHEN isfinite(co) THEN co END AS co,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(humidity) THEN humidity END AS humidity,
       aqi::BIGINT AS aqi, epoch_us(fetched_at) * 1000 AS time_ns
FROM heads
WHERE fetched_at IS NOT NULL AND pm25 IS NOT NULL AND pm10 IS NOT NULL AND co IS NOT NULL
  AND temperature IS NOT NULL AND humidity IS NOT NULL AND city IS NOT NULL
  AND country IS NOT NULL AND aqi IS NOT NULL"""

# Gazetteer places per key text: rows, rows with both coordinates, distinct pairs.
PLACES_CTE = f"""places AS (
  SELECT k_country, k_city, count(*) AS place_rows,
         count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS matches,
         count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL
                             THEN (latitude, longitude) END) AS pairs,
         min(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lat,
         min(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS lon
  FROM (SELECT *, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM gazetteer)
  WHERE {_usable('k_country', 'k_city')}
  GROUP BY k_country, k_city
)"""

GEOCODE_LOCATIONS = f"""WITH {PLACES_CTE},
wanted AS (
  SELECT DISTINCT k_country, k_city FROM (
    SELECT {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM responses
  ) WHERE {_usable('k_country', 'k_city')}
)
SELECT w.k_country AS country, w.k_city AS city,
       CASE WHEN p.pairs = 1 THEN p.lat END AS latitude,
       CASE WHEN p.pairs = 1 THEN p.lon END AS longitude,
       coalesce(p.matches, 0)::BIGINT AS matches
FROM wanted w LEFT JOIN places p USING (k_country, k_city)"""

CATALOG_GAZETTEER_GAPS = f"""WITH {PLACES_CTE},
entries AS (SELECT catalog, unnest(map_entries(locations)) AS e FROM catalogs),
pairs AS (SELECT catalog, e.key AS country, unnest(e.value) AS city FROM entries),
listed AS (
  SELECT DISTINCT catalog, k_country, k_city FROM (
    SELECT catalog, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM pairs
  ) WHERE {_usable('k_country', 'k_city')}
),
outcomes AS (
  SELECT l.catalog, l.k_country AS country, l.k_city AS city,
         CASE WHEN p.place_rows IS NULL THEN 'missing'
              WHEN p.matches = 0 THEN 'no_coordinates'
              WHEN p.pairs > 1 THEN 'ambiguous' END AS reason
  FROM listed l LEFT JOIN places p USING (k_country, k_city)
)
SELECT * FROM outcomes WHERE reason IS NOT NULL"""
