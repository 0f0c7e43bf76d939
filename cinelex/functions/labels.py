"""Column expressions that derive labels: genre tags, age bands and gender sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelex.functions.fields import TRIMMED_CHARS

# Separator between the genre tags of a movie.
GENRE_SEPARATOR = "\\|"

# Age bands: each band includes its upper bound; ages at or below 18
# (negatives included) are '0-18' and ages above 50 are '50+'.
AGE_BOUNDS = (18, 35, 50)
AGE_BANDS = ("0-18", "18-35", "35-50", "50+")

# Column-name suffix for each age band in the per-band mean reports.
AGE_BAND_COLUMNS = ("avg_0_18", "avg_18_35", "avg_35_50", "avg_50_plus")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def genre_tags(genres: Column | str) -> Column:
    """Array of trimmed, non-empty genre tags; repeated tags stay; null gives []."""
    tags = F.transform(
        F.split(F.coalesce(_col(genres), F.lit("")), GENRE_SEPARATOR),
        lambda t: F.btrim(t, F.lit(TRIMMED_CHARS)),
    )
    return F.array_remove(tags, "")


def age_band(age: Column | str, bounds=AGE_BOUNDS, labels=AGE_BANDS) -> Column:
    """Upper-inclusive age band label; null when the age is null."""
    age = _col(age)
    expr = F.when(age <= bounds[0], labels[0])
    for bound, label in zip(bounds[1:], labels[1:-1]):
        expr = expr.when(age <= bound, label)
    return expr.when(age > bounds[-1], labels[-1])


def gender_side(gender: Column | str) -> Column:
    """'M' or 'F' after upper-casing; null for any other or missing gender."""
    g = F.upper(_col(gender))
    return F.when(g.isin("M", "F"), g)
