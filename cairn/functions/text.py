"""Text column helpers, all JVM-side regular expressions and array functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation: the 32 printable characters that are neither letters, digits nor space.
ASCII_PUNCTUATION_CLASS = r"[!-/:-@\[-`{-~]"
# Pictographs removed from posts: everything beyond the Basic Multilingual Plane,
# the miscellaneous symbols and dingbats blocks, and the emoji variation selector.
EMOJI_CLASS = r"[\x{10000}-\x{10FFFF}\x{2600}-\x{27BF}\x{FE0F}]"


def whitespace_tokens(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces."""
    return F.filter(F.split(text, r"\s+"), lambda t: t != F.lit(""))


def lower_tokens(text: Column) -> Column:
    return whitespace_tokens(F.lower(text))


def code_points(text: Column) -> Column:
    """One array element per Unicode code point (surrogate pairs stay whole)."""
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def word_terms(text: Column) -> Column:
    """Lower-cased maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"(?U)\w{2,}"), F.lit(0))


def collapse_spaces(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def clean_post(text: Column) -> Column:
    """Lower-case; drop bracketed parts, links, tags, punctuation, emoji and words with digits."""
    t = F.lower(text)
    t = F.regexp_replace(t, r"(?s)\[.*?\]", "")
    t = F.regexp_replace(t, r"(^|\s)(?:https?://|www\.)\S*", "$1")
    t = F.regexp_replace(t, r"(?s)<.*?>", "")
    t = F.regexp_replace(t, ASCII_PUNCTUATION_CLASS, "")
    t = F.regexp_replace(t, EMOJI_CLASS, "")
    t = F.regexp_replace(t, r"(?U)\S*\d\S*", "")
    return collapse_spaces(t)


def space_punctuation(text: Column) -> Column:
    """Surround every ASCII punctuation mark with spaces, then normalise spacing."""
    return collapse_spaces(F.regexp_replace(text, "(" + ASCII_PUNCTUATION_CLASS + ")", " $1 "))


def token_jaccard(a: Column, b: Column) -> Column:
    """Word-set Jaccard of two token arrays; 0.5 when both are empty."""
    sa, sb = F.array_distinct(a), F.array_distinct(b)
    union = F.size(F.array_union(sa, sb))
    return F.when(union == 0, F.lit(0.5)).otherwise(F.size(F.array_intersect(sa, sb)) / union)
