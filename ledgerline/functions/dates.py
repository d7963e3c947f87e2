"""Parsing the store's date text.

Exports carry dates as text, mostly ``M/d/yyyy`` (one or two digit month and
day) and sometimes ISO ``yyyy-MM-dd``; a few values are empty or impossible
(``13/45/2020``, ``2022-02-30``, ``N/A``).  Parsing is strict: anything that
is not a real calendar date in one of the formats becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, in the order they are tried.
US_DATE = "M/d/yyyy"
ISO_DATE = "yyyy-MM-dd"
DATE_FORMATS = (US_DATE, ISO_DATE)
# Digits each layout takes; the parser alone would let 001/5/2021 pass.
_FORMS = {US_DATE: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", ISO_DATE: r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parses_as(c: Column | str, fmt: str) -> Column:
    """The trimmed text read strictly as ``fmt``; NULL when it is not a real date."""
    text = F.trim(_col(c))
    parsed = F.try_to_date(text, fmt)
    return F.when(text.rlike(_FORMS[fmt]), parsed) if fmt in _FORMS else parsed


def parse_date(c: Column | str, formats: tuple[str, ...] = DATE_FORMATS) -> Column:
    """First successful strict parse of the trimmed text, else NULL."""
    return F.coalesce(*[parses_as(c, f) for f in formats])


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_timestamp(_col(ts)) / 86_400).cast("int"))
