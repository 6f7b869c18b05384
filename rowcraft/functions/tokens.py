"""Tokenising column expressions with the JDK ``String.split`` rules.

``String.split`` keeps leading and inner empty tokens but drops trailing ones:
an empty line gives one empty token and a line made only of delimiters gives
none.  Spark's ``split`` keeps trailing empties, so the trailing delimiters are
stripped first and the two special cases are handled explicitly.  Everything stays a
JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII letters, digits and underscore (the JDK's \W+).
NON_WORD_RUN = "[^A-Za-z0-9_]+"
# One space character, the delimiter of plain space tokenising.
SINGLE_SPACE = " "


def without_trailing(text: Column, run: str) -> Column:
    """``text`` without the characters at its end that the pattern ``run`` matches when read backwards.

    A pattern tied to the end of a text is tried at every place and takes time by the
    square of its length; tied to the beginning of the reversed text it fails at once.
    """
    return F.reverse(F.regexp_replace(F.reverse(text), f"^(?:{run})", ""))


def jdk_split(line: Column, delimiter: str, run: str) -> Column:
    """Array of tokens as ``line.split(delimiter)`` gives them on the JDK; ``run`` matches several delimiters."""
    stripped = without_trailing(line, run)
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter, -1))
    )


def word_tokens(line: Column) -> Column:
    """Lower-cased word tokens: split at runs of non-word characters, then lower-case.

    'café' gives 'caf' and "don't" gives 'don', 't', because \\W is ASCII-only.
    """
    return F.transform(jdk_split(line, NON_WORD_RUN, NON_WORD_RUN), lambda t: F.lower(t))


def space_tokens(line: Column) -> Column:
    """Tokens split at every single space; case, tabs and punctuation are kept."""
    return jdk_split(line, SINGLE_SPACE, SINGLE_SPACE + "+")
