"""Text rules for the raw extracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts the extracts use for "no value". A field holding one of these exactly
# (case and blanks matter) is treated as null by the standardised tables.
NULL_TOKENS = ["", "N/A", "NA", "NULL", "NaN", "None"]


_TOKEN_LIST = ", ".join("'" + t + "'" for t in NULL_TOKENS)


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def null_if_token(col: Column | str) -> Column:
    """The text itself, or null when it is null or one of ``NULL_TOKENS``."""
    if isinstance(col, str):
        n = sql_name(col)
        return F.expr(f"CASE WHEN {n} NOT IN ({_TOKEN_LIST}) THEN {n} END")
    return F.when(~col.isin(NULL_TOKENS), col)


def is_present(col: Column | str) -> Column:
    """True when the text is not null and not a null token; never null.

    A blank ``' '`` or a tab counts as present.
    """
    if isinstance(col, str):
        return F.expr(f"coalesce({sql_name(col)} NOT IN ({_TOKEN_LIST}), false)")
    return F.coalesce(~col.isin(NULL_TOKENS), F.lit(False))


def blank_if_null(col: Column | str) -> Column:
    """The text, with null shown as ``''``."""
    if isinstance(col, str):
        return F.expr(f"coalesce({sql_name(col)}, '')")
    return F.coalesce(col, F.lit(""))
