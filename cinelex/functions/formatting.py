"""Fixed-point number formatting for the text reports.

``format_string`` formats with the JVM's formatter, which rounds the shortest
decimal form of a double half away from zero (4.25 gives 4.3 and 75.5/20 gives
3.78) and always writes a decimal point. ``format_number`` and Python's ``%``
round differently, so the reports only use this module.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(value: Column | str, decimals: int) -> Column:
    """The value with exactly ``decimals`` decimals; null stays null."""
    v = _col(value)
    return F.when(v.isNotNull(), F.format_string(f"%.{decimals}f", v))


def fixed_or(value: Column | str, decimals: int, missing: str) -> Column:
    """Like :func:`fixed`, printing ``missing`` for null."""
    return F.coalesce(fixed(value, decimals), F.lit(missing))
