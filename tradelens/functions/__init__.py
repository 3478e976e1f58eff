"""Column expressions shared by the operators: rounding, text and date rules."""

from tradelens.functions.dates import parse_iso_date
from tradelens.functions.flags import CORE_DOCUMENT_FLAGS, RISK_DOCUMENT_FLAGS, TRACKED_FLAGS
from tradelens.functions.numbers import exact_mean, exact_sum, ratio, round_half_even
from tradelens.functions.text import NULL_TOKENS, blank_if_null, is_present, null_if_token

__all__ = [
    "CORE_DOCUMENT_FLAGS",
    "NULL_TOKENS",
    "RISK_DOCUMENT_FLAGS",
    "TRACKED_FLAGS",
    "blank_if_null",
    "exact_mean",
    "exact_sum",
    "is_present",
    "null_if_token",
    "parse_iso_date",
    "ratio",
    "round_half_even",
]
