"""Text splitting and cleaning expressions.

The producers of these feeds split text the way the JVM's ``String.split``
does: trailing empty strings are dropped but inner and leading ones are
kept.  Spark's ``split`` keeps trailing empties, so the separators at the
end are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that are not part of a word for word counting.
NON_WORD = r"[^a-z0-9_]+"
# Leading / trailing characters removed by a JVM-style trim (code point <= 32).
EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def tokenize(text: Column) -> Column:
    """Lower-case, split on anything but ASCII letters, digits and '_'.

    Lower-casing is language neutral; non-ASCII letters act as separators.
    Empty tokens are dropped.
    """
    return F.array_remove(F.split(F.lower(text), NON_WORD), "")


def split_keep_inner(text: Column, sep: str) -> Column:
    """Split on a single-character separator, dropping only trailing empties.

    A text made only of separators, or empty text, gives an empty array.
    """
    escaped = "\\" + sep if sep in ".|$^*+?()[]{}\\" else sep
    stripped = F.regexp_replace(text, f"{escaped}+\\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(
        F.split(stripped, escaped))


def trim_control(text: Column) -> Column:
    """Remove leading and trailing characters of code point 32 or below."""
    return F.regexp_replace(text, EDGE_CONTROL, "")


def one_line(text: Column) -> Column:
    """Remove every carriage return and line feed."""
    return F.regexp_replace(text, "[\r\n]", "")
