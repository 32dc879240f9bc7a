"""Columns that describe pages and their lines, in Spark functions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\x0b\x0c\r"
# Hashes that stand for a page.  With fewer, many pages of one template look alike.
MARKS = 6


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """Words between ASCII white space; none for a null text."""
    split = F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+")
    return F.filter(split, lambda w: w != "")


def normal_lines(text: Column) -> Column:
    """Lines in lower case with single blanks, without empty ones."""
    folded = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09\x0B-\x0D]+", " ")
    return F.filter(F.transform(F.split(folded, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def marks(some_words: Column, size: int = MARKS) -> Column:
    """The ``size`` smallest hashes of word pairs, which near copies of a text mostly share.

    Unrelated texts may have some pairs in common, but hardly all of these.
    """
    hashes = let(some_words, lambda ws: F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1))))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def page_key(page_words: Column) -> Column:
    """A number that copies of a page share, and most near copies.

    Pages that have only a template in common get different numbers, unless
    none of their own word pairs is among the smallest hashes.
    """
    return F.xxhash64(marks(page_words))
