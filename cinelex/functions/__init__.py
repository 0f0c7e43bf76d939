"""Built-in Spark column expressions used by the analyses."""

from cinelex.functions.fields import (
    field,
    parse_double,
    parse_int,
    parse_long,
    split_fields,
    trim_field,
)
from cinelex.functions.formatting import fixed, fixed_or
from cinelex.functions.labels import age_band, gender_side, genre_tags
from cinelex.functions.text import has_text, normalize_text, split_words, text_words

__all__ = [
    "age_band",
    "field",
    "fixed",
    "fixed_or",
    "gender_side",
    "genre_tags",
    "has_text",
    "normalize_text",
    "parse_double",
    "parse_int",
    "parse_long",
    "split_fields",
    "split_words",
    "text_words",
    "trim_field",
]
