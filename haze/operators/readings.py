"""Decoding and checking the readings topic.

A topic record carries one reading as UTF-8 JSON with nine fields. The
consumer decodes each record against a fixed schema, turns anything it cannot
use into nulls, and keeps only complete readings for the time-series store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haze.functions.numeric import epoch_seconds, present, timestamp_from_seconds

RECORD_ID = ("topic", "partition", "offset")
MEASURES = ("pm25", "pm10", "co", "temperature", "humidity")

# The payload schema of a reading, field for field; every field is nullable.
# Variants keep the JSON type, which tells 7 from "7".
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("timestamp", T.VariantType()),
    T.StructField("pm25", T.VariantType()),
    T.StructField("pm10", T.VariantType()),
    T.StructField("co", T.VariantType()),
    T.StructField("temperature", T.VariantType()),
    T.StructField("humidity", T.VariantType()),
    T.StructField("city", T.VariantType()),
    T.StructField("country", T.VariantType()),
    T.StructField("aqi", T.IntegerType()),
])

# The nine checked fields of a decoded reading, in payload order, with the
# payload timestamp already turned into event_time.
READING_FIELDS = ("event_time", "pm25", "pm10", "co", "temperature", "humidity",
                  "city", "country", "aqi")
READING_COLUMNS = ("topic", "partition", "offset") + READING_FIELDS


def _text(value: Column) -> Column:
    return value.cast("string")


def _valid_utf8(value: Column) -> Column:
    return F.call_function("is_valid_utf8", _text(value))


def _json_values(text: Column, kind: str) -> Column:
    """The JSON values that ``text`` consists of; null if anything else is in it."""
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>")


def decode_payload(value: Column) -> Column:
    """Parse a binary JSON value into an array of one payload struct.

    The struct is null or all null for null, empty, truncated or non-object
    input, invalid UTF-8, and for text with anything after the object.
    """
    parsed = F.when(value.isNotNull() & _valid_utf8(value), _json_values(_text(value), PAYLOAD_SCHEMA.simpleString()))
    return F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))


def json_number(value: Column) -> Column:
    """A variant's number as a double; null for other types, texts that spell a number included."""
    quoted = F.schema_of_variant(value).isin("STRING", "BOOLEAN")
    return F.when(~quoted, F.try_variant_get(value, "$", "double"))


def _json_string(name: str) -> Column:
    return F.when(F.schema_of_variant(F.col(name)) == "STRING", F.try_variant_get(F.col(name), "$", "string"))


def decode_stream(messages: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode records as they come, copies included, with their columns ``carry``; usable on streams.

    The payload is parsed once per record: ``inline`` keeps the optimizer
    from copying the parse into every later filter on a decoded field.
    """
    parsed = messages.select(
        "topic", "partition", "offset",
        F.col("timestamp").alias("broker_time"),
        "value", *carry,
        F.inline(decode_payload(F.col("value"))),
    )
    return parsed.select(
        "topic", "partition", "offset", "broker_time", "value", *carry,
        timestamp_from_seconds(json_number(F.col("timestamp"))).alias("event_time"),
        *(json_number(F.col(m)).alias(m) for m in MEASURES),
        *(_json_string(n).alias(n) for n in ("city", "country")), "aqi",
    )


def sent_records(messages: DataFrame) -> DataFrame:
    """Every distinct topic record, not decoded, with broker_time and its value."""
    return messages.select(*RECORD_ID, F.col("timestamp").alias("broker_time"), "value").distinct()


def decode_records(messages: DataFrame, raw: bool = True, unique: bool = False,
                   carry: tuple[str, ...] = ()) -> DataFrame:
    """Every distinct topic record, decoded, with broker_time and, if ``raw``, its value.

    Copies of a record are equal in every column, so they are removed as equal
    rows. Later filters then run before the shuffle, and nothing is sorted.
    With ``unique`` the messages have no copies, so there is no shuffle either.
    """
    decoded = decode_stream(messages, carry)
    kept = decoded if raw else decoded.drop("value")
    return kept if unique else kept.distinct()


def decode_messages(messages: DataFrame) -> DataFrame:
    """One decoded reading per distinct record; undecodable input gives nulls."""
    return decode_stream(messages).select(*READING_COLUMNS).distinct()


def complete(df: DataFrame) -> Column:
    """All nine fields present; NaN counts as a value."""
    cond = F.lit(True)
    for name in READING_FIELDS:
        cond = cond & F.col(name).isNotNull()
    return cond


def require_complete(readings: DataFrame) -> DataFrame:
    """The consumer's check: keep readings whose nine fields are all non-null."""
    return readings.filter(complete(readings))


def drop_missing(df: DataFrame, subset) -> DataFrame:
    """Drop rows where any column of ``subset`` is null or NaN."""
    cond = F.lit(True)
    for name in subset:
        col = F.col(name)
        if isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType)):
            cond = cond & present(col)
        else:
            cond = cond & col.isNotNull()
    return df.filter(cond)


# The processing step's required columns: the five measures, city and AQI.
PROCESSING_SUBSET = MEASURES + ("city", "aqi")


def drop_incomplete_measures(readings: DataFrame) -> DataFrame:
    """Drop readings missing a measure, the city or the AQI (NaN is missing)."""
    return drop_missing(readings, PROCESSING_SUBSET)


def drop_any_missing(readings: DataFrame) -> DataFrame:
    """Drop readings with any of the nine fields null or NaN."""
    return drop_missing(readings, READING_FIELDS)


def quarantine(records: DataFrame) -> DataFrame:
    """Records the consumer rejects, each with the first reason that applies.

    Takes the output of :func:`decode_records`. ``missing`` lists the null
    fields of a decodable record in payload order.
    """
    value = F.col("value")
    text = _text(value)
    all_null = F.lit(True)
    for name in READING_FIELDS:
        all_null = all_null & F.col(name).isNull()
    missing = F.filter(
        F.array(*[F.when(F.col(n).isNull(), F.lit("timestamp" if n == "event_time" else n))
                  for n in READING_FIELDS]),
        lambda x: x.isNotNull())
    values = _json_values(text, "variant")
    parsed = F.when(F.size(values) == 1, F.get(values, F.lit(0)))
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(F.length(value) == 0, F.lit("empty_value"))
              .when(~_valid_utf8(value), F.lit("bad_utf8"))
              .when(all_null & parsed.isNull(), F.lit("bad_json"))
              .when(all_null & ~is_object, F.lit("not_object"))
              .otherwise(F.lit("missing_field")))
    rejected = records.filter(~complete(records))
    return rejected.select(
        "topic", "partition", "offset", "broker_time",
        reason.alias("reason"),
        F.when(reason == "missing_field", missing)
         .otherwise(F.array().cast("array<string>")).alias("missing"),
        "value",
    )


def dedupe_redelivered(records: DataFrame) -> DataFrame:
    """One reading per distinct payload: the first record sent with those bytes.

    Takes :func:`sent_records` or :func:`decode_records` output. Grouping is on
    the exact value bytes, so payloads that only decode alike stay apart. The
    aggregation combines on the map side, so a payload sent very many times
    stays cheap. Only the first records are decoded, after the last shuffle.
    """
    first = F.min(F.struct("broker_time", "partition", "offset", "topic"))
    grouped = (records.filter(F.col("value").isNotNull() & (F.length("value") > 0))
               .groupBy("value")
               .agg(first.alias("r"), F.count(F.lit(1)).alias("copies")))
    firsts = grouped.select("r.*", "value", "copies").withColumnRenamed("broker_time", "timestamp")
    return decode_records(firsts, unique=True, carry=("copies",)).select(*READING_COLUMNS, "copies")


def encode_value(event_time: Column, fields: dict[str, Column]) -> Column:
    """UTF-8 JSON of a reading with all nine keys; nulls written, NaN bare."""
    doc = F.to_json(
        F.struct(epoch_seconds(event_time).alias("timestamp"),
                 *[fields[n].alias(n) for n in READING_FIELDS[1:]]),
        {"ignoreNullFields": "false"})
    # JSON writers quote non-finite numbers; the readings format has them bare.
    doc = F.regexp_replace(
        doc, r'("(?:timestamp|pm25|pm10|co|temperature|humidity)"):"(NaN|-?Infinity)"', "$1:$2")
    return F.encode(doc, "UTF-8")


def encode_readings(readings: DataFrame) -> DataFrame:
    """Serialise readings as UTF-8 JSON message values (the producer's format)."""
    value = encode_value(F.col("event_time"), {n: F.col(n) for n in READING_FIELDS})
    return readings.select("partition", "offset", value.alias("value"))
