"""Titles that are probably one film spelt in two ways.

Two strings within two edits of each other become equal when up to two characters
are deleted from each. So every title is listed under all its forms with up to two
characters left out, and titles meet where a form is shared; the exact distance is
then worked out for these few. Digits must agree anyway, and with the spaces and
brackets around them they are left out of the forms, which makes these fewer and keeps
titles of one year apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelex.plans.learning import stored

MOST_EDITS = 2


def _without_one(form: Column) -> Column:
    """The string with each of its characters left out in turn."""
    return F.transform(
        F.sequence(F.lit(1), F.char_length(form)),
        lambda at: F.concat(F.substring(form, F.lit(1), at - 1), F.substring(form, at + 1, F.char_length(form))),
    )


def misspelt_titles(titles: DataFrame) -> DataFrame:
    """``title, other_title, edits``: pairs of different titles with the same digits that two edits or fewer part.

    Letter case does not count. The smaller title comes first.
    """
    lower = F.lower("title")
    # A title makes hundreds of forms, so the number of tasks is set here: by the size of the titles it would be one.
    tasks = int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = titles.select("title").where("title is not null").repartition(tasks, "title").distinct().select(
        "title", F.regexp_replace(lower, "[^0-9]", "").alias("digits"), F.regexp_replace(lower, r"[0-9 ()]", "").alias("form")
    )
    one = F.when(F.char_length("form") > 0, F.array_distinct(_without_one(F.col("form")))).otherwise(F.array().cast("array<string>"))
    once = named.select("title", "digits", "form", one.alias("once"))
    two = F.flatten(F.transform(F.filter("once", lambda form: form != ""), _without_one))
    keys = F.array_distinct(F.transform(F.concat(F.array("form"), F.col("once"), two), lambda form: F.xxhash64("digits", form)))
    listed = stored(once.select("title", F.explode(keys).alias("key")), "title_forms")
    met = listed.alias("a").join(listed.alias("b"), "key").where("a.title < b.title").select("a.title", F.col("b.title").alias("other_title")).distinct()
    # Stored, as the join would otherwise work out the distance of each title to itself under all its forms.
    pairs = stored(met, "title_pairs")
    digits = lambda name: F.regexp_replace(F.lower(name), "[^0-9]", "")
    edits = F.levenshtein(F.lower("title"), F.lower("other_title"), MOST_EDITS)
    return pairs.where(digits("title") == digits("other_title")).withColumn("edits", edits).where(F.col("edits") >= 0)

