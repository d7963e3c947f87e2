"""Column expressions shared by every plan."""

from ledgerline.functions.dates import ISO_DATE, US_DATE, parse_date, parses_as
from ledgerline.functions.money import (
    MONEY,
    TOTAL,
    mean_half_up,
    ratio_half_up,
    to_cents,
)
from ledgerline.functions.text import name_key, normalize_header_name

__all__ = [
    "ISO_DATE",
    "US_DATE",
    "parse_date",
    "parses_as",
    "MONEY",
    "TOTAL",
    "mean_half_up",
    "ratio_half_up",
    "to_cents",
    "name_key",
    "normalize_header_name",
]
