"""Column expressions for delimited lines: bounded splits, trimming and number parsing."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 .. U+0020 (control characters and the space), which is
# what a Java-style trim strips from both ends of a field. Plain SQL trim only
# strips spaces and would leave tabs and carriage returns behind.
TRIMMED_CHARS = "".join(chr(c) for c in range(0x21))

# Field separator of the rating, movie and user files.
COMMA_SPACE = ", "

INTEGER_PATTERN = "^[+-]?[0-9]+$"
DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = COMMA_SPACE, limit: int = -1) -> Column:
    """Split a line at each literal ``sep`` into at most ``limit`` fields.

    The last field keeps the rest of the line, including later separators.
    """
    return F.split(_col(line), re.escape(sep), limit)


def field(parts: Column, i: int) -> Column:
    """The i-th field (0-based) of a split, or null when the line is shorter."""
    return F.get(parts, i)


def trim_field(c: Column | str) -> Column:
    """Strip U+0000 .. U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(TRIMMED_CHARS))


def parse_long(c: Column | str) -> Column:
    """Whole-number text to bigint; null for anything else (``1.5``, ``abc``, empty)."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_int(c: Column | str) -> Column:
    """Whole-number text to int; null for anything else or out of range."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Decimal-number text to double; null for anything else (``abc``, ``forty``, empty)."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def empty_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c != "", c)
