"""Strict parsing of text dates and UTC timestamps from JSON feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.columns import col

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 6 digits, then Z.
ISO_UTC_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?Z\z"
# yyyy-MM-dd only.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_utc_timestamp(c) -> Column:
    """The instant named by ISO text ending in ``Z``, else null.

    The shape is checked first, then the cast rejects impossible values such
    as 30 February or hour 24.  The ``Z`` stays in the text handed to the
    cast, so the result does not depend on the session time zone.
    """
    c = col(c)
    return F.when(c.rlike(ISO_UTC_PATTERN), c.try_cast("timestamp"))


def parse_date(c) -> Column:
    """The calendar day named by ``yyyy-MM-dd`` text, else null."""
    c = col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
