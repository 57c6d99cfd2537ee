"""Stored history replies of the air-quality service (table ``responses``).

A reply body is a JSON object whose ``data`` list holds hourly records,
newest first. Per-reply work (checking, first record, feature flags, means)
uses array functions on the reply row itself, so it needs no shuffle; only
choosing each location's current reply and merging replies across fetches
group rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haze.functions.aqi import alert_columns
from haze.functions.keys import with_location_key
from haze.functions.numeric import present, timestamp_from_seconds
from haze.functions.times import utc_date
from haze.operators.readings import READING_FIELDS, encode_value, json_number
from haze.sources.upsert import upsert

LOCATION = ("country", "city")
RECORD_MEASURES = ("pm25", "pm10", "co", "temperature", "humidity")

NUMBERS = ("ts", *RECORD_MEASURES)  # an hourly record's keys whose values are numbers; aqi is a whole one
RECORD_FIELDS = ("pos", "record_time", "aqi", "pm25", "pm10", "co", "temperature", "humidity",
                 "present")
# Defaults the dashboard uses when a reply has no usable temperature or humidity.
DEFAULT_TEMPERATURE = 20.0
DEFAULT_HUMIDITY = 50.0

FETCH_FIELDS = ("fetch_id", "country", "city", "fetched_at", "latitude", "longitude", "status", "attempts")


def _body_keys(body: Column) -> Column:
    return F.call_function("json_object_keys", body)


def split_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct fetch, with ``reject_reason`` (null when accepted).

    Keeps the reply's coordinates, status, attempts and its ``data`` list
    (``items``: each record's JSON text and numbers) for the later per-reply steps.
    """
    # Only a reply with status 200 can be accepted, so no other body is parsed.
    body = F.when(F.col("status") == 200, F.col("body"))
    # In brackets, so that text after the object makes the whole body invalid.
    # Bare NaN tokens are accepted, as the service's clients do.
    listed = F.concat(F.lit("["), body, F.lit("]"))
    items, values = (F.get(F.from_json(listed, f"array<struct<data: array<{kind}>>>"), F.lit(0))["data"]
                     for kind in ("string", "variant"))
    # Only the variant tells the number NaN from the text "NaN", and a record from a text that holds one.
    items = F.zip_with(items, values, lambda item, value: F.struct(
        F.when(F.schema_of_variant(value).startswith("OBJECT"), item).alias("text"),
        *[json_number(F.try_variant_get(value, f"$.{n}", "variant")).alias(n) for n in NUMBERS]))
    # ``inline`` keeps the optimizer from copying the parse into every later use of its results.
    parsed = F.array(F.struct(F.from_json(listed, "array<map<string,string>>").alias("tops"), items.alias("items")))
    fetches = responses.dropDuplicates(["fetch_id"]).select(*FETCH_FIELDS, F.inline(parsed))
    # The top level as a map of raw JSON texts: null unless the body is an object.
    top = F.when(F.size("tops") == 1, F.get("tops", F.lit(0)))
    reason = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("unresolved"))
              .when(F.col("status").isNull(), F.lit("no_reply"))
              .when(F.col("status") != 200, F.concat(F.lit("http_"), F.col("status").cast("string")))
              .when(top.isNull(), F.lit("bad_body"))
              .when(~F.map_contains_key(top, "data") | F.col("items").isNull(), F.lit("no_data"))
              .when(F.size("items") == 0, F.lit("empty_data")))
    return fetches.select(
        *FETCH_FIELDS, reason.alias("reject_reason"),
        F.when(reason.isNull(), F.col("items")).alias("items"),
    ).withColumn("accepted", F.col("reject_reason").isNull())


def write_split(split: DataFrame, out: str) -> None:
    """Write sorted fetches in one pass as two outputs, ``outcome=accepted`` and ``outcome=rejected``."""
    outcome = F.when(F.col("accepted"), F.lit("accepted")).otherwise(F.lit("rejected"))
    split.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(out)


def accepted_responses(split: DataFrame) -> DataFrame:
    """Accepted replies with their list elements (``items``), also parsed into ``records`` (array of structs)."""
    return split.filter("accepted").withColumn("records", parse_records(F.col("items")))


def record_fields(item: Column, pos: Column) -> list[Column]:
    """The fields of one list element, RECORD_FIELDS.

    A field of the wrong JSON type is null; an element that is not an object
    gives null fields and an empty ``present``.
    """
    keys = F.coalesce(_body_keys(item["text"]), F.array().cast("array<string>"))
    return [pos.cast("int").alias("pos"),
            timestamp_from_seconds(item["ts"]).alias("record_time"),
            F.from_json(item["text"], "aqi int")["aqi"].alias("aqi"),
            *[item[m].alias(m) for m in RECORD_MEASURES],
            F.array_sort(keys).alias("present")]


def parse_records(items: Column) -> Column:
    """Turn each list element into a record struct with its position."""
    return F.transform(items, lambda item, pos: F.struct(*record_fields(item, pos)))


def explode_history(accepted: DataFrame) -> DataFrame:
    """One row per record of each accepted reply, keeping list position.

    Elements become rows before they are parsed, so only the fields that are used later cost anything.
    """
    reply = ("fetch_id", *LOCATION, "latitude", "longitude", "fetched_at")
    elements = accepted.select(*reply, F.posexplode("items").alias("pos", "item"))
    return elements.select(*reply, *record_fields(F.col("item"), F.col("pos")))


def attach_coordinates(history: DataFrame) -> DataFrame:
    """History rows with their reply's request coordinates.

    The coordinates travel with each reply row through the explode, so the
    copy needs no join.
    """
    return history.select("fetch_id", *LOCATION, *RECORD_FIELDS,
                          "latitude", "longitude")


def _has_key(name: str) -> Column:
    return F.exists("records", lambda r: F.array_contains(r["present"], name))


def check_columns(accepted: DataFrame) -> DataFrame:
    """Which dashboard features each accepted reply supports."""
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    flags = accepted.select("fetch_id", _has_key("pm10").alias("has_pm10"),
                            _has_key("co").alias("has_co"), _has_key("aqi").alias("has_aqi"),
                            has_coords.alias("has_coordinates"))
    return flags.withColumns({
        "can_forecast": F.col("has_pm10") & F.col("has_co"),
        "can_alert": F.col("has_aqi"),
        "can_map": F.col("has_coordinates"),
    })


def head_readings(accepted: DataFrame) -> DataFrame:
    """One reading per accepted reply from its first record, stamped with the fetch time."""
    first = F.get(F.col("records"), 0)
    return accepted.select(
        "fetch_id", F.col("fetched_at").alias("event_time"),
        *[first[m].alias(m) for m in RECORD_MEASURES], "city", "country",
        first["aqi"].alias("aqi"))


def fetch_outcomes(split: DataFrame) -> DataFrame:
    """Per requested location: fetches, accepted, each kind of failure, attempts, retries."""
    r = F.col("reject_reason")

    def n(cond):
        return F.count(F.when(cond, 1))

    per_spelling = split.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("fetches"),
        n(r.isNull()).alias("accepted"),
        n(r == "unresolved").alias("unresolved"),
        n(r == "no_reply").alias("no_reply"),
        n(r.startswith("http_")).alias("http_error"),
        n(r.isin("bad_body", "no_data", "empty_data")).alias("bad_reply"),
        F.sum("attempts").alias("attempts"),
        n(F.col("attempts") > 1).alias("retried"))
    counts = ("fetches", "accepted", "unresolved", "no_reply", "http_error", "bad_reply",
              "attempts", "retried")
    return with_location_key(per_spelling).groupBy(*LOCATION).agg(
        *[F.sum(c).cast("long").alias(c) for c in counts])


def current_responses(accepted: DataFrame) -> DataFrame:
    """Each location's current reply: its accepted one with the greatest (fetched_at, fetch_id).

    Returns the reply rows with (country, city) as key text. The choice is a
    max-by aggregate, combined map-side, over narrow columns; the chosen
    replies are then picked out by fetch id.
    """
    keyed = with_location_key(accepted)
    best = keyed.groupBy(*LOCATION).agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
    return keyed.join(best, [*LOCATION, "fetch_id"], "left_semi")


def _mean_of(field: str) -> Column:
    values = F.filter(F.transform("records", lambda r: r[field]), lambda v: present(v))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def with_feature_means(current: DataFrame) -> DataFrame:
    """Add the four forecast-input means of a reply and whether it qualifies.

    ``means_ok`` is false when the reply has no usable pm10 or no usable co.
    """
    return current.withColumns({
        "pm10_mean": _mean_of("pm10"),
        "co_mean": _mean_of("co"),
        "temperature_mean": F.coalesce(_mean_of("temperature"), F.lit(DEFAULT_TEMPERATURE)),
        "humidity_mean": F.coalesce(_mean_of("humidity"), F.lit(DEFAULT_HUMIDITY)),
    }).withColumn("means_ok", F.col("pm10_mean").isNotNull() & F.col("co_mean").isNotNull())


MEANS = ("pm10_mean", "co_mean", "temperature_mean", "humidity_mean")


def feature_means(current: DataFrame) -> DataFrame:
    """Forecast-input means over each location's current reply."""
    return with_feature_means(current).filter("means_ok").select(
        *LOCATION, "fetch_id", *MEANS)


def current_alert_from_history(current: DataFrame) -> DataFrame:
    """Alert for each location from the first record of its current reply."""
    first = F.get(F.col("records"), 0)
    return current.select(*LOCATION, "fetch_id", first["record_time"].alias("record_time"),
                          first["aqi"].alias("aqi")) \
        .withColumns(alert_columns("aqi"))


def location_summary(current: DataFrame) -> DataFrame:
    """Dashboard header per location: map coordinates, size and time span of its history."""
    n = F.size("records")
    return current.select(
        *LOCATION, "fetch_id", "fetched_at", "latitude", "longitude",
        n.cast("long").alias("records"),
        F.get(F.col("records"), 0)["record_time"].alias("newest_time"),
        F.get(F.col("records"), n - 1)["record_time"].alias("oldest_time"))


def preview_history(current: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` records of each location's current reply."""
    head = current.select(*LOCATION, "fetch_id", F.inline(F.slice("records", 1, n)))
    return head.select(*LOCATION, "pos", "fetch_id", "record_time", "aqi", *RECORD_MEASURES)


def aqi_series(current: DataFrame) -> DataFrame:
    """AQI against record position for each location's current reply, gaps kept."""
    return current.select(*LOCATION, F.inline("records")).select(*LOCATION, "pos", "aqi")


def location_dashboard(current: DataFrame) -> DataFrame:
    """Every location's dashboard row: reply, coordinates, means, alert and what can be shown."""
    first = F.get(F.col("records"), 0)
    can_forecast = _has_key("pm10") & _has_key("co")
    rows = with_feature_means(current)
    means = [F.when(F.col("means_ok"), F.col(m)).alias(m) for m in MEANS]
    return rows.select(
        *LOCATION, "fetch_id", "fetched_at", "latitude", "longitude",
        F.size("records").cast("long").alias("records"),
        can_forecast.alias("can_forecast"), *means,
        first["aqi"].alias("aqi"),
    ).withColumns(alert_columns("aqi"))


def merge_history_series(accepted: DataFrame) -> DataFrame:
    """One record per location and hour across all accepted replies.

    The newest fetch holding an hour wins it, and within one reply the lowest
    position. Records are reduced with a max-by aggregate that combines on the
    map side, so overlapping replies of a busy location are merged in parallel.
    """
    history = explode_history(with_location_key(accepted)).filter(F.col("record_time").isNotNull())
    return merge_series(history)


SERIES_FIELDS = ("fetch_id", "pos", "aqi", *RECORD_MEASURES)


def merge_series(history: DataFrame) -> DataFrame:
    """Resolve (country, city, record_time) duplicates: greatest (fetched_at, fetch_id, -pos)."""
    rank = F.struct("fetched_at", "fetch_id", (-F.col("pos")).alias("neg_pos"))
    winner = F.max_by(F.struct(*SERIES_FIELDS, "fetched_at"), rank)
    merged = history.groupBy(*LOCATION, "record_time").agg(winner.alias("w"))
    return merged.select(*LOCATION, "record_time", *[F.col(f"w.{c}").alias(c) for c in SERIES_FIELDS],
                         F.col("w.fetched_at").alias("fetched_at"))


SERIES_COLUMNS = ("country", "city", "record_time", *SERIES_FIELDS)


def series_rows(accepted: DataFrame) -> DataFrame:
    """Hourly records of accepted replies, keyed by place and hour, with the UTC date of the hour."""
    history = explode_history(with_location_key(accepted)).filter(F.col("record_time").isNotNull())
    return history.select(*LOCATION, "record_time", *SERIES_FIELDS, "fetched_at",
                          utc_date(F.col("record_time")).alias("date"))


def upsert_series(spark, table: str, accepted: DataFrame) -> list:
    """Upsert the hourly records of accepted replies into a series table.

    Keyed by (country, city, record_time) and partitioned by the UTC date of
    the hour. A stored hour is replaced when a newer fetch holds it; within
    the new replies the newest fetch, then the lowest position, wins.
    """
    rows = series_rows(accepted)
    rank = [F.col("fetched_at"), F.col("fetch_id"), -F.col("pos")]
    return upsert(spark, table, rows, (*LOCATION, "record_time"), rank)


TOPIC = "air_quality"


def reply_messages(responses: DataFrame, topic: str = TOPIC) -> DataFrame:
    """(fetch_id, key, topic, value): the reading message of every accepted reply.

    The value is the reply's head reading as UTF-8 JSON with all nine keys;
    readings are sent without a key.
    """
    heads = head_readings(accepted_responses(split_responses(responses)))
    value = encode_value(F.col("event_time"), {n: F.col(n) for n in READING_FIELDS})
    return heads.select("fetch_id", F.lit(None).cast("binary").alias("key"),
                        F.lit(topic).alias("topic"), value.alias("value"))
