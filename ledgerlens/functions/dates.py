"""Date expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.text import trim_ws

# Order dates arrive as US month/day/year (no leading zeros needed) or as ISO dates. Each
# format is paired with the exact shape of text it accepts.
ORDER_DATE_FORMATS = (
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
)

_MICROS_PER_DAY = 86_400_000_000


def parse_date(c: Column, formats: tuple[tuple[str, str], ...] = ORDER_DATE_FORMATS) -> Column:
    """The trimmed text parsed by the first format whose shape it has; null when none fits."""
    t = trim_ws(c)
    return F.coalesce(*[F.when(t.rlike(shape), F.try_to_date(t, fmt)) for fmt, shape in formats])


def local_date(ts: Column, tz: Column) -> Column:
    """Calendar date of the instant ``ts`` in the IANA zone ``tz``.

    ``from_utc_timestamp`` moves the instant by the zone's offset at that moment; the day is
    then read in UTC arithmetic, so the result does not depend on the session time zone.
    """
    shifted = F.unix_micros(F.from_utc_timestamp(ts, tz))
    return F.date_from_unix_date(F.floor(shifted / F.lit(_MICROS_PER_DAY)).cast("int"))
