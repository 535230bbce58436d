"""Strict parsing of the text dates of match sheets and rating rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def strict_timestamp(col: Column | str) -> Column:
    """``TIMESTAMP_NTZ`` of text in exactly the form yyyy-MM-dd HH:mm:ss, else null.

    ``try_to_timestamp`` with the pattern rejects other layouts and impossible dates such as
    2011-02-30; the value itself is then taken by a cast to ``timestamp_ntz`` so that no session
    time zone takes part.
    """
    c = F.col(col) if isinstance(col, str) else col
    ok = F.try_to_timestamp(c, F.lit(DATE_FORMAT)).isNotNull()
    return F.when(ok, c.try_cast("timestamp_ntz"))
