"""Column expressions on hand-made values."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinelex.functions import (
    age_band,
    fixed,
    fixed_or,
    gender_side,
    genre_tags,
    normalize_text,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    split_words,
    text_words,
    trim_field,
)


def _one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("out")).first().out


def test_trim_strips_control_characters_and_spaces(spark):
    assert _one(spark, trim_field("v"), "\t\r 07 \x00\n") == "07"
    assert _one(spark, trim_field("v"), " a b ") == "a b"


def test_bounded_split_keeps_the_rest_in_the_last_field(spark):
    assert _one(spark, split_fields("v", limit=3), "7, Up, Away (1990), Drama") == [
        "7", "Up", "Away (1990), Drama"
    ]
    assert _one(spark, split_fields("v", limit=4), "") == [""]


def test_number_parsing_is_strict(spark):
    cases = {"12": (12, 12, 12.0), "-3": (-3, -3, -3.0), "1.5": (None, None, 1.5),
             "abc": (None, None, None), "": (None, None, None), "forty": (None, None, None),
             "99999999999": (99999999999, None, 99999999999.0), ".5": (None, None, 0.5)}
    for text, (as_long, as_int, as_double) in cases.items():
        assert _one(spark, parse_long("v"), text) == as_long, text
        assert _one(spark, parse_int("v"), text) == as_int, text
        assert _one(spark, parse_double("v"), text) == as_double, text


def test_age_bands_include_their_upper_bound(spark):
    df = spark.createDataFrame([(a,) for a in [-1, 0, 18, 19, 35, 36, 50, 51, None]], "v int")
    got = [r.b for r in df.select(age_band("v").alias("b")).collect()]
    assert got == ["0-18", "0-18", "0-18", "18-35", "18-35", "35-50", "35-50", "50+", None]


def test_gender_side_ignores_case_only(spark):
    df = spark.createDataFrame([(g,) for g in ["M", "m", "F", "f", "X", None, " M"]], "v string")
    assert [r.g for r in df.select(gender_side("v").alias("g")).collect()] == [
        "M", "M", "F", "F", None, None, None
    ]


def test_fixed_point_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(4.25,), (75.5 / 20,), (43.5 / 20,), (2.0,), (-1.25,), (None,)], "v double")
    one = [r.x for r in df.select(fixed("v", 1).alias("x")).collect()]
    two = [r.x for r in df.select(fixed_or("v", 2, "NA").alias("x")).collect()]
    assert one == ["4.3", "3.8", "2.2", "2.0", "-1.3", None]
    assert two == ["4.25", "3.78", "2.18", "2.00", "-1.25", "NA"]


def test_genre_tags_are_trimmed_non_empty_and_repeatable(spark):
    assert _one(spark, genre_tags("v"), "War||War| Drama |") == ["War", "War", "Drama"]
    assert _one(spark, genre_tags("v"), None) == []


def test_text_words_equal_blanking_then_splitting(spark):
    # Made-up review text mixing accents, digits, symbols, CJK and emoji.
    texts = ["PHÒNG Đẹp, 10/10! wi-fi a×b 中文", "  ok!!!\tgood\nnight 😊 ", "", "123 456", "Ằ-ằ"]
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    rows = df.select(
        text_words("v").alias("direct"), split_words(normalize_text("v")).alias("split")
    ).collect()
    for r in rows:
        assert r.direct == r.split
    assert rows[0].direct == ["phòng", "đẹp", "wi", "fi", "a×b"]


def test_normalized_text_keeps_its_length(spark):
    text = "PHÒNG Đẹp, 10/10! wi-fi"
    out = _one(spark, normalize_text("v"), text)
    assert out == "phòng đẹp" + " " * 9 + "wi fi"
    assert len(out) == len(text)


def test_expressions_compose_in_one_projection(spark):
    df = spark.createDataFrame([("1, 7, 4.5, 100",)], "line string")
    parts = F.transform(split_fields("line", limit=4), lambda f: trim_field(f))
    row = df.select(parse_double(F.get(parts, 2)).alias("r"), parse_long(F.get(parts, 3)).alias("ts")).first()
    assert (row.r, row.ts) == (4.5, 100)
