"""Finding places by what people type, despite missing accents and small misspellings.

Only places that share a pair of neighbouring letters with the typed name are
compared with it. An edit changes at most two pairs, so of any 2k + 1 pairs
of a name one is left after k edits; the rarest are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haze.functions.keys import key_text

CHARS_PER_EDIT = 5  # a name may differ by one edit for so many of its characters


def folded(name: Column) -> Column:
    """Key text without accents and other combining marks."""
    split = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), key_text(name), F.lit(False))
    return F.when(name.isNotNull(), F.regexp_replace(split, r"\p{M}+", ""))


def _pairs(city: Column) -> Column:
    """Neighbouring letters; the whole name in front serves names too short for an edit."""
    letters = F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(city) - 1, F.lit(1))), lambda i: F.substr(city, i, F.lit(2)))
    return F.array_distinct(F.concat(F.array(F.concat(F.lit("="), city, F.lit("="))), letters))


def find_places(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """request_id, label, latitude, longitude and edits for every row of ``requests`` (request_id, label).

    A label is a city, a comma and a country. The country must agree but for
    case, accents and outer white space; of its cities the nearest within the
    allowed edits count. If they have exactly one pair of coordinates, that is
    the answer, else the coordinates are null. ``edits`` is null if no city is
    near enough, or the label is null or has no comma.
    """
    pair = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(), F.struct("latitude", "longitude"))
    places = gazetteer.select(folded(F.col("country")).alias("country"), folded(F.col("city")).alias("place"), pair.alias("pair")) \
        .groupBy("country", "place").agg(F.min("pair").alias("least"), F.max("pair").alias("most"))
    index = places.filter("place is not null").withColumn("pair", F.explode(_pairs(F.col("place"))))
    part = lambda i: folded(F.regexp_extract("label", r"(?s)^(.*),(.*)$", i))
    asked = requests.select("request_id", "label", F.when(F.contains("label", F.lit(",")), part(1)).alias("city"), part(2).alias("country"))

    names = asked.filter("city is not null").select("country", "city").distinct()
    edits = F.floor(F.char_length("city") / CHARS_PER_EDIT).cast("int")
    pairs = names.select("country", "city", edits.alias("allowed"), F.explode(_pairs(F.col("city"))).alias("pair")) \
        .filter((F.col("allowed") > 0) != F.col("pair").startswith("="))
    seen = index.groupBy("country", "pair").agg(F.count("*").alias("seen"))
    rarest = F.row_number().over(Window.partitionBy("country", "city").orderBy(F.coalesce("seen", F.lit(0)), "pair"))
    sought = pairs.join(seen, ["country", "pair"], "left").withColumn("rank", rarest).filter("rank <= 2 * allowed + 1")
    near = (sought.join(index, ["country", "pair"]).select("country", "city", "allowed", "place", "least", "most").distinct()
            .withColumn("edits", F.levenshtein("city", "place")).filter("edits <= allowed")
            .groupBy("country", "city", "edits").agg(F.min("least").alias("least"), F.max("most").alias("most"))
            .groupBy("country", "city").agg(F.min_by(F.struct("edits", "least", "most"), "edits").alias("found")))
    only = F.when(F.col("found.least") == F.col("found.most"), F.col("found.least"))
    return asked.join(near, ["country", "city"], "left").select(
        "request_id", "label", only["latitude"].alias("latitude"), only["longitude"].alias("longitude"), F.col("found.edits").alias("edits"))
