"""Surrogate trip key.

The key is the lower-case hex MD5 of the key fields rendered as text and
joined by '-'.  A NULL field renders as ''.  Timestamps render as
'YYYY-MM-DD HH:MM:SS+00' (UTC clock time with the offset the warehouse prints).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_text(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render one key field as text, NULL as ''."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, T.TimestampNTZType):
        # The zone-less value's own text (no session-zone conversion), whole seconds.
        text = F.concat(F.substring(c.cast("string"), 1, 19), F.lit("+00"))
    elif isinstance(dtype, T.TimestampType):
        text = F.concat(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit("+00"))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def surrogate_key(*fields: tuple[Column | str, T.DataType | None]) -> Column:
    """MD5 surrogate key over ``(column, type)`` pairs, in the given order."""
    parts = [key_text(c, t) for c, t in fields]
    return F.md5(F.concat_ws("-", *parts))


def trip_key(vendor: Column | str, pickup: Column | str) -> Column:
    """The trip key of a (vendor, pickup time) pair."""
    return surrogate_key((vendor, T.LongType()), (pickup, T.TimestampNTZType()))
