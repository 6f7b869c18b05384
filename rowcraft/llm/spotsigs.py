"""Document fingerprints from the words that follow common words (SpotSigs).

Common words such as "the" or "und" stand in running prose but rarely in menus and
link lists.  Each of them is an anchor.  The next content words after it, with
common words skipped, form a chain, and the hash of a chain is a signature.  The
chains that begin at each content word are signatures too, so that lists and tables
have some; a chain after an anchor thus counts twice.  A document's fingerprint is
the set of its signatures.  Two fingerprints are
compared by the Jaccard index of their sets.  Sets are first put into classes by
length, so that sets from classes too far apart are known to differ without
looking at them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
COMMON = (
    "the of and to in is that for it was on be with as by this are or an at from",
    "le la les de des du et un une est en que qui dans pour par sur au pas ce",
    "der die das und ist von den zu mit sich ein eine nicht auf im dem es für als auch",
    "el los las y del que se por con una su para al lo como más pero sus esta o",
)
ANCHOR = "\u0001"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed a single time however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def signatures(text: Column, chain: int = 2) -> Column:
    """array<int>: the sorted distinct signatures of a text, at least one.

    Case and punctuation do not matter.  All texts follow one rule, so a small edit
    changes few signatures.  Only a text with fewer than ``chain`` content words has
    no chain; the hash of the whole text is its signature.  A null text counts as
    empty.
    """
    words = "|".join(sorted({w for line in COMMON for w in line.split()}))
    text = F.coalesce(text, F.lit(""))
    spaced = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(spaced, f" (?:{words})(?= )", f" {ANCHOR}")
    skip, word = f"[ {ANCHOR}]", f"[^ {ANCHOR}]++"
    follow = f"(?=({word}{f'{skip}++{word}' * (chain - 1)}))"
    after_anchors = F.regexp_extract_all(marked, F.lit(f"{ANCHOR}{skip}*+{follow}"), F.lit(1))
    at_each_word = F.regexp_extract_all(marked, F.lit(f"(?<= ){follow}"), F.lit(1))
    number = lambda c: F.shiftright(F.xxhash64(c), 32).cast("int")
    plain = lambda c: F.translate(c, f" {ANCHOR}", "")
    chains = F.concat(
        F.transform(after_anchors, lambda c: number(F.concat(F.lit(ANCHOR), plain(c)))),
        F.transform(at_each_word, lambda c: number(plain(c))),
    )
    found = F.array_sort(F.array_distinct(chains))
    return once(found, lambda s: F.when(F.array_size(s) > 0, s).otherwise(F.array(number(text))))


def fingerprint(signatures: Column) -> Column:
    """The signatures as text: eight hexadecimal digits each, joined."""
    return F.array_join(F.transform(signatures, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0")), "")


def length_class(signatures: Column, least: float) -> Column:
    """Sets whose classes differ by over one have a Jaccard index below ``least``."""
    return F.floor(F.log(F.array_size(signatures)) / -math.log(least))


def likeness(a: Column, b: Column, least: float = 0.05) -> Column:
    """Jaccard index of two signature sets; 0 where their lengths alone keep it below ``least``."""
    shared = F.array_size(F.array_intersect(a, b))
    close = F.abs(length_class(a, least) - length_class(b, least)) <= 1
    close = close & (F.least(F.array_size(a), F.array_size(b)) >= F.greatest(F.array_size(a), F.array_size(b)) * least)
    return F.when(close, shared / (F.array_size(a) + F.array_size(b) - shared)).otherwise(F.lit(0.0))
