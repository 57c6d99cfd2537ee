"""What the readings jobs return, stated in DuckDB SQL over the stored tables.

Each constant is a complete query over the table ``messages`` (and
``catalogs`` where named), registered as views under their own names. They
state results independently of the Spark code, row for row, and the tests
compare each job with its query.
"""

# Key text of a location name: white space trimmed, Unicode NFC, lower case.
_SPACE = r"[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]"


def key_text(expr: str) -> str:
    return f"lower(nfc_normalize(regexp_replace({expr}, '^{_SPACE}+|{_SPACE}+$', '', 'g')))"


def _number(field: str) -> str:
    path = f"'$.{field}'"
    return (f"CASE WHEN json_type(obj, {path}) IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') "
            f"THEN json_extract(obj, {path})::DOUBLE END")


def band_case(aqi: str, index: int) -> str:
    """Band (0), severity (1) or message (2) of an AQI expression."""
    levels = [("Unhealthy", "warning", "Unhealthy Air Quality!"),
              ("Moderate", "info", "Moderate Air Quality"),
              ("Good", "success", "Good Air Quality")]
    return (f"CASE WHEN {aqi} > 100 THEN '{levels[0][index]}' "
            f"WHEN {aqi} > 50 THEN '{levels[1][index]}' "
            f"WHEN {aqi} IS NOT NULL THEN '{levels[2][index]}' END")


def alert_select(aqi: str) -> str:
    return (f"{band_case(aqi, 0)} AS band, {band_case(aqi, 1)} AS severity, "
            f"{band_case(aqi, 2)} AS message")


# Distinct topic records, their payload decoded into the nine reading fields.
DECODED_CTES = f"""
records AS (
  SELECT DISTINCT ON (topic, "partition", "offset")
         topic, "partition", "offset", make_timestamp(epoch_us("timestamp")) AS broker_time, value
  FROM messages
),
texts AS (
  SELECT *, CASE WHEN value IS NOT NULL AND octet_length(value) > 0 THEN try(decode(value)) END AS txt
  FROM records
),
objects AS (
  SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS obj
  FROM texts
),
decoded AS (
  SELECT topic, "partition", "offset", broker_time, value, txt,
         CASE WHEN isfinite({_number('timestamp')})
              THEN make_timestamp(round({_number('timestamp')} * 1000000)::BIGINT) END AS event_time,
         {_number('pm25')} AS pm25, {_number('pm10')} AS pm10, {_number('co')} AS co,
         {_number('temperature')} AS temperature, {_number('humidity')} AS humidity,
         CASE WHEN json_type(obj, '$.city') = 'VARCHAR' THEN json_extract_string(obj, '$.city') END AS city,
         CASE WHEN json_type(obj, '$.country') = 'VARCHAR' THEN json_extract_string(obj, '$.country') END AS country,
         CASE WHEN json_type(obj, '$.aqi') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(json_extract(obj, '$.aqi') AS INTEGER) END AS aqi
  FROM objects
),
complete AS (
  SELECT * FROM decoded
  WHERE event_time IS NOT NULL AND pm25 IS NOT NULL AND pm10 IS NOT NULL AND co IS NOT NULL
    AND temperature IS NOT NULL AND humidity IS NOT NULL AND city IS NOT NULL
    AND country IS NOT NULL AND aqi IS NOT NULL
)"""

READING_COLUMNS = ('topic, "partition", "offset", event_time, pm25, pm10, co, temperature, '
                   'humidity, city, country, aqi')


def _keyed(source: str) -> str:
    """A CTE ``keyed`` of ``source`` rows with usable location key text in k_country, k_city."""
    return f"""keyed AS (
  SELECT * FROM (
    SELECT *, {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM {source}
  ) WHERE k_country IS NOT NULL AND k_country <> '' AND k_city IS NOT NULL AND k_city <> ''
)"""


DECODE_MESSAGES = f"WITH {DECODED_CTES} SELECT {READING_COLUMNS} FROM decoded"

REQUIRE_COMPLETE = f"WITH {DECODED_CTES} SELECT {READING_COLUMNS} FROM complete"

DROP_INCOMPLETE_MEASURES = f"""WITH {DECODED_CTES}
SELECT {READING_COLUMNS} FROM decoded
WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND pm10 IS NOT NULL AND NOT isnan(pm10)
  AND co IS NOT NULL AND NOT isnan(co) AND temperature IS NOT NULL AND NOT isnan(temperature)
  AND humidity IS NOT NULL AND NOT isnan(humidity) AND city IS NOT NULL AND aqi IS NOT NULL"""

DROP_ANY_MISSING = f"""WITH {DECODED_CTES}
SELECT {READING_COLUMNS} FROM complete
WHERE NOT isnan(pm25) AND NOT isnan(pm10) AND NOT isnan(co) AND NOT isnan(temperature)
  AND NOT isnan(humidity)"""

CLASSIFY_AQI = f"""WITH {DECODED_CTES}
SELECT "partition", "offset", aqi, {alert_select('aqi')} FROM decoded"""

CURRENT_ALERTS = f"""WITH {DECODED_CTES}, {_keyed('complete')},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY k_country, k_city
                               ORDER BY event_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM keyed
)
SELECT k_country AS country, k_city AS city, event_time, "partition", "offset", aqi,
       {alert_select('aqi')}
FROM latest WHERE rn = 1"""

ALERT_CHANGES = f"""WITH {DECODED_CTES}, {_keyed('complete')},
banded AS (SELECT *, {band_case('aqi', 0)} AS band FROM keyed),
ordered AS (
  SELECT *, lag(band) OVER (PARTITION BY k_country, k_city
                            ORDER BY event_time, "partition", "offset") AS previous_band
  FROM banded
)
SELECT k_country AS country, k_city AS city, event_time, "partition", "offset", aqi, band,
       previous_band
FROM ordered WHERE previous_band IS NULL OR band <> previous_band"""

DAILY_ALERT_COUNTS = f"""WITH {DECODED_CTES}, {_keyed('complete')}
SELECT k_country AS country, k_city AS city, CAST(event_time AS DATE) AS date,
       count(*)::BIGINT AS readings,
       count(*) FILTER (WHERE aqi <= 50)::BIGINT AS good,
       count(*) FILTER (WHERE aqi > 50 AND aqi <= 100)::BIGINT AS moderate,
       count(*) FILTER (WHERE aqi > 100)::BIGINT AS unhealthy
FROM keyed GROUP BY ALL"""

LOCATION_FRESHNESS = f"""WITH {DECODED_CTES}, {_keyed('complete')},
newest AS (SELECT max(event_time) AS t FROM complete),
per_location AS (
  SELECT k_country AS country, k_city AS city, count(*)::BIGINT AS readings,
         max(event_time) AS last_event_time, max(broker_time) AS last_broker_time
  FROM keyed GROUP BY ALL
)
SELECT p.*, (epoch_us(n.t) - epoch_us(p.last_event_time)) / 1000000.0 AS lag_seconds
FROM per_location p, newest n"""

LATE_READINGS = f"""WITH {DECODED_CTES}
SELECT "partition", "offset", country, city, event_time, broker_time,
       (epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 AS delay_seconds
FROM complete
WHERE (epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0 > 3600"""

DEDUPE_REDELIVERED_READINGS = f"""WITH {DECODED_CTES},
sent AS (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY broker_time, "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY value) AS copies
  FROM decoded WHERE value IS NOT NULL AND octet_length(value) > 0
)
SELECT {READING_COLUMNS}, copies::BIGINT AS copies FROM sent WHERE rn = 1"""


def _trunc(col: str) -> str:
    return f"CASE WHEN isfinite({col}) THEN TRY_CAST(trunc({col}) AS BIGINT) END"


def _finite(col: str) -> str:
    return f"CASE WHEN isfinite({col}) THEN {col} END"


POINT_SELECT = (f"'air_quality_data' AS measurement, city, country, {_trunc('pm25')} AS pm25, "
                f"{_trunc('pm10')} AS pm10, {_finite('co')} AS co, "
                f"{_finite('temperature')} AS temperature, {_finite('humidity')} AS humidity, "
                f"aqi::BIGINT AS aqi")

TO_POINTS = f"""WITH {DECODED_CTES}
SELECT "partition", "offset", {POINT_SELECT}, epoch_us(event_time) * 1000 AS time_ns FROM complete"""

UPSERT_POINTS_STORE = f"""WITH {DECODED_CTES},
written AS (
  SELECT {POINT_SELECT}, epoch_us(event_time) * 1000 AS time_ns,
         row_number() OVER (PARTITION BY city, country, epoch_us(event_time)
                            ORDER BY broker_time DESC, "partition" DESC, "offset" DESC) AS rn
  FROM complete
)
SELECT measurement, city, country, pm25, pm10, co, temperature, humidity, aqi, time_ns
FROM written WHERE rn = 1"""


def _trend(unit: str) -> str:
    stats = []
    for m in ("pm25", "pm10", "co", "temperature", "humidity"):
        v = f"CASE WHEN NOT isnan({m}) THEN {m} END"
        stats.append(f"count({v})::BIGINT AS {m}_count, avg({v}) AS {m}_mean, "
                     f"min({v}) AS {m}_min, max({v}) AS {m}_max")
    stats.append("count(aqi)::BIGINT AS aqi_count, avg(aqi)::DOUBLE AS aqi_mean, "
                 "min(aqi) AS aqi_min, max(aqi) AS aqi_max")
    return f"""WITH {DECODED_CTES}, {_keyed('decoded WHERE event_time IS NOT NULL')}
SELECT k_country AS country, k_city AS city, date_trunc('{unit}', event_time) AS window_start,
       date_trunc('{unit}', event_time) + INTERVAL 1 {unit} AS window_end,
       count(*)::BIGINT AS readings, {', '.join(stats)}
FROM keyed GROUP BY k_country, k_city, date_trunc('{unit}', event_time)"""


HOURLY_TREND_ROLLUP = _trend("hour")
DAILY_TREND_ROLLUP = _trend("day")

WORST_LOCATIONS_BY_PM25 = f"""WITH {DECODED_CTES}, {_keyed('complete WHERE NOT isnan(pm25)')},
per_location AS (
  SELECT k_country AS country, k_city AS city, count(*)::BIGINT AS readings, avg(pm25) AS pm25_mean
  FROM keyed GROUP BY ALL HAVING count(*) >= 50
)
SELECT (row_number() OVER (ORDER BY pm25_mean DESC, country, city))::INTEGER AS rank,
       country, city, readings, pm25_mean
FROM per_location ORDER BY pm25_mean DESC, country, city LIMIT 10"""

SELECT_CATALOG_LOCATIONS = f"""WITH {DECODED_CTES},
entries AS (SELECT unnest(map_entries(locations)) AS e FROM catalogs WHERE catalog = 'producer'),
pairs AS (SELECT e.key AS country, unnest(e.value) AS city FROM entries),
listed AS (SELECT DISTINCT {key_text('country')} AS k_country, {key_text('city')} AS k_city FROM pairs)
SELECT {READING_COLUMNS} FROM complete
WHERE ({key_text('country')}, {key_text('city')}) IN (SELECT (k_country, k_city) FROM listed)"""

QUARANTINE_BAD_MESSAGES = f"""WITH {DECODED_CTES},
rejected AS (
  SELECT * FROM decoded d
  WHERE NOT EXISTS (SELECT 1 FROM complete c WHERE c.topic = d.topic
                    AND c."partition" = d."partition" AND c."offset" = d."offset")
),
reasons AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value'
                 WHEN octet_length(value) = 0 THEN 'empty_value'
                 WHEN txt IS NULL THEN 'bad_utf8'
                 WHEN NOT json_valid(txt) THEN 'bad_json'
                 WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
                 ELSE 'missing_field' END AS reason
  FROM rejected
)
SELECT topic, "partition", "offset", broker_time, reason,
       CASE WHEN reason = 'missing_field' THEN list_filter([
         CASE WHEN event_time IS NULL THEN 'timestamp' END, CASE WHEN pm25 IS NULL THEN 'pm25' END,
         CASE WHEN pm10 IS NULL THEN 'pm10' END, CASE WHEN co IS NULL THEN 'co' END,
         CASE WHEN temperature IS NULL THEN 'temperature' END,
         CASE WHEN humidity IS NULL THEN 'humidity' END, CASE WHEN city IS NULL THEN 'city' END,
         CASE WHEN country IS NULL THEN 'country' END, CASE WHEN aqi IS NULL THEN 'aqi' END],
         lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS missing,
       value
FROM reasons"""

# Points that line protocol can carry, each once.
SENT_POINTS = f"""SELECT DISTINCT measurement, city, country, pm25, pm10, co, temperature, humidity, aqi, time_ns
FROM ({TO_POINTS})
WHERE coalesce(pm25, pm10, co, temperature, humidity, aqi) IS NOT NULL
  AND city <> '' AND country <> '' AND NOT contains(city || country, chr(10))
  AND right(city, 1) <> chr(92) AND right(country, 1) <> chr(92)"""

SILENT_LOCATIONS = f"""WITH {DECODED_CTES}, {_keyed('decoded')},
heard AS (
  SELECT k_country AS country, k_city AS city, broker_time AS last_heard,
         lead(broker_time) OVER (PARTITION BY k_country, k_city ORDER BY broker_time) AS heard_again
  FROM keyed
)
SELECT country, city, last_heard, last_heard + INTERVAL 24 HOUR AS silent_from, heard_again FROM heard
WHERE coalesce(heard_again, (SELECT max(broker_time) FROM records)) > last_heard + INTERVAL 24 HOUR"""
