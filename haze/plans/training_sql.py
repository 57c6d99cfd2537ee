"""What the forecaster's data-preparation jobs return, stated in DuckDB SQL.

Each constant is a complete query over the table ``station_hours``,
registered as a view under its own name. The tests compare each job with
its query.
"""

FEATURES = ("co", "temperature", "humidity", "pm25")

TRAINING_CTES = """
rows AS (
  SELECT DISTINCT ON (row_no) row_no, station,
         make_timestamp(year, month, day, hour, 0, 0) AS event_time,
         co, temperature, humidity, pm25
  FROM station_hours
),
clean AS (
  SELECT * FROM rows
  WHERE pm25 IS NOT NULL AND NOT isnan(pm25) AND temperature IS NOT NULL AND NOT isnan(temperature)
    AND humidity IS NOT NULL AND NOT isnan(humidity) AND co IS NOT NULL AND NOT isnan(co)
),
bounds AS (
  SELECT min(co) AS min_co, max(co) AS max_co, min(temperature) AS min_temperature,
         max(temperature) AS max_temperature, min(humidity) AS min_humidity,
         max(humidity) AS max_humidity, min(pm25) AS min_pm25, max(pm25) AS max_pm25
  FROM clean
),
scaled AS (
  SELECT row_no, station, event_time,
         (co - min_co) / CASE WHEN max_co - min_co = 0 THEN 1 ELSE max_co - min_co END AS co,
         (temperature - min_temperature) / CASE WHEN max_temperature - min_temperature = 0 THEN 1
                                                ELSE max_temperature - min_temperature END AS temperature,
         (humidity - min_humidity) / CASE WHEN max_humidity - min_humidity = 0 THEN 1
                                          ELSE max_humidity - min_humidity END AS humidity,
         (pm25 - min_pm25) / CASE WHEN max_pm25 - min_pm25 = 0 THEN 1 ELSE max_pm25 - min_pm25 END AS pm25
  FROM clean, bounds
),
windows AS (
  SELECT * FROM (
    SELECT station, row_no, event_time,
           list([co, temperature, humidity, pm25]) OVER (
             PARTITION BY station ORDER BY event_time, row_no
             ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS x,
           pm25 AS y,
           row_number() OVER (PARTITION BY station ORDER BY event_time, row_no) AS n
    FROM scaled
  ) WHERE n > 24
)"""

READ_TRAINING_TABLE = f"WITH {TRAINING_CTES} SELECT * FROM rows"

DROP_INCOMPLETE_TRAINING_ROWS = f"WITH {TRAINING_CTES} SELECT * FROM clean"


def _stack(source: str, keys: str = "") -> str:
    parts = [f"SELECT {keys}'{f}' AS feature, {i} AS position, min({f}) AS min, max({f}) AS max "
             f"FROM {source}{' GROUP BY station' if keys else ''}"
             for i, f in enumerate(FEATURES)]
    return " UNION ALL ".join(parts)


FIT_MINMAX = f"WITH {TRAINING_CTES} {_stack('clean')}"

FIT_MINMAX_PER_STATION = f"WITH {TRAINING_CTES} {_stack('clean', 'station, ')}"

APPLY_MINMAX = f"WITH {TRAINING_CTES} SELECT * FROM scaled"

INVERSE_MINMAX = f"""WITH {TRAINING_CTES}
SELECT row_no, station, event_time,
       co * (max_co - min_co) + min_co AS co,
       temperature * (max_temperature - min_temperature) + min_temperature AS temperature,
       humidity * (max_humidity - min_humidity) + min_humidity AS humidity,
       pm25 * (max_pm25 - min_pm25) + min_pm25 AS pm25
FROM scaled, bounds"""

MAKE_SEQUENCES = f"WITH {TRAINING_CTES} SELECT station, row_no, event_time, x, y FROM windows"

CHRONOLOGICAL_SPLIT = f"""WITH {TRAINING_CTES},
numbered AS (
  SELECT station, row_no,
         (row_number() OVER (PARTITION BY station ORDER BY event_time, row_no) - 1)::INTEGER AS window_index,
         count(*) OVER (PARTITION BY station) AS n_windows
  FROM windows
)
SELECT station, row_no, window_index,
       CASE WHEN window_index < floor(floor(n_windows * 0.8) * 0.9) THEN 'train'
            WHEN window_index < floor(n_windows * 0.8) THEN 'validation'
            ELSE 'test' END AS split
FROM numbered"""

REGULAR_STATION_HOURS = f"""
WITH {TRAINING_CTES.split("clean AS")[0]}
hours AS (
  SELECT DISTINCT ON (station, event_time) station, event_time,
         {", ".join(f"CASE WHEN NOT isnan({f}) THEN {f} END AS {f}" for f in FEATURES)}
  FROM rows WHERE station IS NOT NULL AND event_time IS NOT NULL
  ORDER BY station, event_time, row_no DESC
),
sensors AS (
  SELECT station, coalesce(bool_or(NOT isnan(co)), false) AS has_co FROM rows GROUP BY station
),
grid AS (
  SELECT station, unnest(generate_series(min(event_time), max(event_time), INTERVAL 1 HOUR)) AS event_time
  FROM hours GROUP BY station
),
filled AS (
  SELECT g.station, g.event_time, has_co, h0.pm25 IS NOT NULL AS measured,
         {", ".join(f"coalesce(h0.{f}, h1.{f}, h2.{f}, h3.{f}) AS {f}" for f in FEATURES)},
         list_filter([{", ".join(f"CASE WHEN h0.{f} IS NULL AND coalesce(h1.{f}, h2.{f}, h3.{f}) IS NOT NULL THEN '{f}' END"
                                 for f in FEATURES)}], lambda f: f IS NOT NULL) AS carried
  FROM grid g JOIN sensors USING (station)
  {" ".join(f"LEFT JOIN hours h{i} ON h{i}.station = g.station AND h{i}.event_time = g.event_time - INTERVAL {i} HOUR"
            for i in range(4))}
)
SELECT station, event_time, co, temperature, humidity, pm25, carried,
       measured AND count(*) FILTER (WHERE (co IS NOT NULL OR NOT has_co) AND temperature IS NOT NULL
                                       AND humidity IS NOT NULL AND pm25 IS NOT NULL)
         OVER (PARTITION BY station ORDER BY event_time
               RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) = 24 AS labels_window
FROM filled
"""
