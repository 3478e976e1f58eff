"""Date parsing for text date columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_iso_date(col: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` text, trimmed of surrounding spaces, into a date.

    Anything that is not a valid calendar date in exactly that shape becomes
    null: ``TBC``, ``31/01/2026``, ``2025-02-30``, ``20250715``, ``2026-13-01``.
    The shape check keeps the parser from accepting one-digit months or days;
    ``try_to_date`` returns null instead of raising under ANSI mode.
    """
    if isinstance(col, str):
        t = "trim(`" + col.replace("`", "``") + "`)"
        return F.expr(f"CASE WHEN {t} RLIKE '{ISO_DATE_SHAPE}' THEN try_to_date({t}, 'yyyy-MM-dd') END")
    c = F.trim(col)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))
