"""Text helpers. Case folding applies only to ASCII letters, so accented characters in names are preserved."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)


def is_non_empty(text: Column) -> Column:
    """Return true if the text has at least one character, and false if it is empty or null."""
    return text.isNotNull() & (text != "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the pattern. Unlike ``$``, this does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_capture(text: Column, pattern: str) -> Column:
    """Return group 1 of the first match, or null if there is none (``regexp_extract`` returns an empty string)."""
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def ascii_upper(text: Column) -> Column:
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the substring, ignoring ASCII case. Return false for null text."""
    return coalesce(text.rlike(rf"(?i)\Q{substring}\E"), lit(False))


def trim_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace, including line breaks."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def collapse_whitespace(text: Column) -> Column:
    """Trim the text and collapse each run of whitespace to a single space, as a browser does."""
    return trim(regexp_replace(text, r"(?U)\s++", " "))
