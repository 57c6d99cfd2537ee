"""Places: resolving location names to coordinates and limiting work to catalogues.

The gazetteer and the catalogues are lookup tables. Whether a join broadcasts
them is left to Spark, which decides by their size in bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haze.functions.keys import key_text, with_location_key

LOCATION = ("country", "city")


def gazetteer_summary(gazetteer: DataFrame) -> DataFrame:
    """Per key text of (country, city): rows, rows with both coordinates,
    distinct coordinate pairs, and the pair when there is exactly one."""
    has_coords = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    pair = F.when(has_coords, F.struct("latitude", "longitude"))
    keyed = with_location_key(gazetteer)
    summary = keyed.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(pair).alias("matches"),
        F.count_distinct(pair).alias("pairs"),
        F.min(pair).alias("pair"))
    return summary.select(
        *LOCATION, "rows", "matches", "pairs",
        F.when(F.col("pairs") == 1, F.col("pair.latitude")).alias("latitude"),
        F.when(F.col("pairs") == 1, F.col("pair.longitude")).alias("longitude"))


def geocode(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Resolve distinct location keys to coordinates; unknown or ambiguous stay null.

    ``locations`` holds raw (country, city) names; the result has one row per
    usable key text with ``matches``, the gazetteer rows matched with both
    coordinates.
    """
    keys = with_location_key(locations.select(*LOCATION)).distinct()
    summary = gazetteer_summary(gazetteer)
    joined = keys.join(summary, list(LOCATION), "left")
    return joined.select(*LOCATION, "latitude", "longitude",
                         F.coalesce("matches", F.lit(0)).cast("long").alias("matches"))


def catalog_locations(catalogs: DataFrame, catalog: str | None = None,
                      country: str | None = None) -> DataFrame:
    """(catalog, country, city) pairs listed in the catalogues, as key text.

    A null map or an empty city list contributes nothing. ``catalog`` and
    ``country`` (compared as key text) narrow the list when given.
    """
    rows = catalogs
    if catalog is not None:
        rows = rows.filter(F.col("catalog") == catalog)
    pairs = rows.select("catalog", F.explode("locations").alias("country", "cities")) \
        .select("catalog", "country", F.explode("cities").alias("city"))
    keyed = with_location_key(pairs)
    if country is not None:
        keyed = keyed.filter(F.col("country") == key_text(F.lit(country)))
    return keyed.distinct()


def select_catalog_locations(readings: DataFrame, catalogs: DataFrame,
                             catalog: str = "producer", country: str | None = None) -> DataFrame:
    """Readings whose location is listed in one catalogue (optionally one country of it)."""
    listed = catalog_locations(catalogs, catalog, country).select(
        F.col("country").alias("_k_country"), F.col("city").alias("_k_city"))
    keyed = readings.withColumns({"_k_country": key_text("country"), "_k_city": key_text("city")})
    kept = keyed.join(listed, ["_k_country", "_k_city"], "left_semi")
    return kept.drop("_k_country", "_k_city")


def catalog_gazetteer_gaps(catalogs: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Catalogued locations that cannot be placed on the map, with the reason."""
    listed = catalog_locations(catalogs)
    summary = gazetteer_summary(gazetteer)
    joined = listed.join(summary, list(LOCATION), "left")
    reason = (F.when(F.col("rows").isNull(), F.lit("missing"))
              .when(F.col("matches") == 0, F.lit("no_coordinates"))
              .when(F.col("pairs") > 1, F.lit("ambiguous")))
    return joined.select("catalog", *LOCATION, reason.alias("reason")).filter(
        F.col("reason").isNotNull())

