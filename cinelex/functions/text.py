"""Column expressions for review text: cleaning and word splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as letters in review text: ASCII letters plus the
# code-point range U+00C0 (À) .. U+1EF9 (ỹ), which covers Vietnamese letters.
LETTERS = "a-zA-ZÀ-ỹ"

# Anything that is neither a letter nor ASCII whitespace is blanked. In Java
# regular expressions \s is the ASCII whitespace class [ \t\n\x0B\f\r].
NOT_LETTER_OR_SPACE = f"[^{LETTERS}\\s]"

WHITESPACE_RUN = "\\s+"

# A maximal run of letters: the words left after blanking and splitting.
LETTER_RUN = f"[{LETTERS}]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lowercase, then replace every non-letter, non-whitespace character by one space.

    Nothing is trimmed or collapsed, so the length is kept whenever lowercasing
    keeps it. Accents are neither folded nor normalised.
    """
    return F.regexp_replace(F.lower(_col(text)), NOT_LETTER_OR_SPACE, " ")


def split_words(normalized: Column | str) -> Column:
    """Split normalised text on runs of whitespace, dropping empty pieces."""
    return F.array_remove(F.split(_col(normalized), WHITESPACE_RUN), "")


def text_words(text: Column | str) -> Column:
    """The words of raw review text, as :func:`split_words` of :func:`normalize_text` gives them.

    Blanking every non-letter and splitting on whitespace leaves exactly the
    maximal runs of letters of the lowercased text, so the runs are extracted
    directly, in one regular-expression pass.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER_RUN), 0)


def has_text(text: Column | str) -> Column:
    """True for text that is neither null nor the empty string."""
    c = _col(text)
    return c.isNotNull() & (c != "")
