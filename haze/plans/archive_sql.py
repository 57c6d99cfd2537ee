"""What the archive and topic health jobs return, stated in DuckDB SQL."""

from haze.plans.history_sql import MERGE_HISTORY_SERIES
from haze.plans.readings_sql import DECODED_CTES, HOURLY_TREND_ROLLUP

_MEASURES = ("pm25", "pm10", "co", "temperature", "humidity", "aqi")


def _spare(m: str) -> str:
    return f"CASE WHEN NOT isnan(s.{m}::DOUBLE) THEN s.{m}::DOUBLE END"


BUILD_HOURLY_ARCHIVE = f"""WITH trend AS ({HOURLY_TREND_ROLLUP}),
series AS ({MERGE_HISTORY_SERIES}),
latest AS (
  SELECT DISTINCT ON (country, city, date_trunc('hour', record_time))
         *, date_trunc('hour', record_time) AS hour
  FROM series ORDER BY record_time DESC
)
SELECT coalesce(t.country, s.country) AS country, coalesce(t.city, s.city) AS city,
       coalesce(t.window_start, s.hour) AS hour, coalesce(t.readings, 0)::BIGINT AS readings,
       {", ".join(f"coalesce(t.{m}_mean, {_spare(m)}) AS {m}" for m in _MEASURES)},
       list_filter([{", ".join(f"CASE WHEN t.{m}_mean IS NULL AND {_spare(m)} IS NOT NULL THEN '{m}' END" for m in _MEASURES)}],
                   lambda name: name IS NOT NULL) AS filled
FROM trend t FULL JOIN latest s ON t.country = s.country AND t.city = s.city AND t.window_start = s.hour"""

UNHEALTHY_SPELLS = f"""WITH archive AS ({BUILD_HOURLY_ARCHIVE}),
bad AS (SELECT * FROM archive WHERE aqi > 100),
marked AS (
  SELECT *, lag(hour) OVER w IS DISTINCT FROM hour - INTERVAL 1 HOUR AS begins
  FROM bad WINDOW w AS (PARTITION BY country, city ORDER BY hour)
),
numbered AS (
  SELECT *, sum(begins::INTEGER) OVER (PARTITION BY country, city ORDER BY hour) AS spell FROM marked
)
SELECT country, city, min(hour) AS start_time, max(hour) + INTERVAL 1 HOUR AS end_time,
       count(*)::BIGINT AS hours, max(aqi) AS peak_aqi,
       first(hour ORDER BY aqi DESC, hour) AS peak_time, avg(pm25) AS pm25_mean
FROM numbered GROUP BY country, city, spell"""

_FIELDS = ("event_time", "pm25", "pm10", "co", "temperature", "humidity", "city", "country", "aqi")
_INCOMPLETE = " OR ".join(f"{f} IS NULL" for f in _FIELDS)

TOPIC_HEALTH = f"""WITH {DECODED_CTES},
judged AS (
  SELECT *, {_INCOMPLETE} AS incomplete, octet_length(value) > 0 AS has_value,
         row_number() OVER (PARTITION BY value ORDER BY broker_time, "partition", "offset") AS nth
  FROM decoded
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*)::BIGINT AS records,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS missing_offsets, max(broker_time) AS last_broker_time,
       count(*) FILTER (has_value AND nth > 1)::BIGINT AS resent, count(*) FILTER (incomplete)::BIGINT AS rejected,
       count(*) FILTER (NOT incomplete AND epoch_us(broker_time) - epoch_us(event_time) > 3600000000)::BIGINT AS late
FROM judged GROUP BY topic, "partition\""""
