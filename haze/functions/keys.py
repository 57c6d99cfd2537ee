"""Location key text: how the jobs decide two spellings name the same place.

Readings and replies spell places with padding, tabs, mixed case and both
composed and decomposed Unicode. The key text of a name is the name trimmed
of white space, put in Unicode NFC and lower-cased. NFC runs in the JVM
through ICU (shipped with Spark), so keying a row never leaves whole-stage
execution for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: Unicode White_Space plus the ASCII
# separator controls that Python's str.strip also removes.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(c: str | Column) -> Column:
    """Trim, NFC-normalise and lower-case a name; null stays null."""
    c = _col(c)
    trimmed = F.regexp_replace(c, _EDGE_SPACE, "")
    nfc = F.call_function("reflect", F.lit("com.ibm.icu.text.Normalizer"),
                          F.lit("compose"), trimmed, F.lit(False))
    return F.when(c.isNotNull(), F.lower(nfc))


def usable_key(*cols: str | Column) -> Column:
    """True when every key part is present and not empty."""
    cond = F.lit(True)
    for c in cols:
        c = _col(c)
        cond = cond & c.isNotNull() & (c != "")
    return cond


def with_location_key(df, country: str = "country", city: str = "city",
                      out_country: str = "country", out_city: str = "city"):
    """Replace (country, city) by their key text and drop rows whose key is unusable."""
    keyed = df.withColumns({out_country: key_text(country), out_city: key_text(city)})
    return keyed.filter(usable_key(out_country, out_city))
