"""Column expressions shared by the operators: time parsing, banding, money."""

from lakecart.functions.banding import band, band_desc
from lakecart.functions.money import money_avg, money_sum, round_half_up
from lakecart.functions.timeparse import ISO_8601_PATTERN, parse_iso8601, utc_date

__all__ = [
    "ISO_8601_PATTERN",
    "band",
    "band_desc",
    "money_avg",
    "money_sum",
    "parse_iso8601",
    "round_half_up",
    "utc_date",
]
