"""Cleaning and matching of manually entered text."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITE_SPACE = " \t\n\v\f\r"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and dashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def trim_ascii(text: Column) -> Column:
    """Strip leading and trailing ASCII whitespace; Spark's ``trim`` removes only spaces."""
    return F.btrim(text, F.lit(ASCII_WHITE_SPACE))


def is_not_blank(text: Column) -> Column:
    """Return whether the text is neither null nor blank."""
    return text.isNotNull() & (trim_ascii(text) != "")


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any uppercase keyword, ignoring case; false for null."""
    upper_text = F.upper(text)
    return text.isNotNull() & reduce(
        operator.or_, (upper_text.contains(keyword) for keyword in keywords)
    )


def last_word(text: Column) -> Column:
    """Return the last word, splitting on ASCII whitespace; null for null or blank text."""
    return F.nullif(F.element_at(F.split(trim_ascii(text), r"\s+"), -1), F.lit(""))


def first_match(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies ``predicate``, or null if none does."""
    return F.get(F.filter(values, predicate), 0)
