"""Text normalization and tokenization helpers shared by the corpus operators."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_letter_runs(text: Column | str) -> Column:
    """Lowercase the text and extract its maximal runs of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def extract_normalized_words(text: Column | str) -> Column:
    """Split the text into lowercase words, discarding whitespace and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def strip_html_tags(html: Column | str) -> Column:
    """Replace each HTML tag with a space. Approximate, but sufficient for word counts."""
    return regexp_replace(html, "<[^<>]*>", " ")
