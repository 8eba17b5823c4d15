"""Text cleaning expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicflow.config import UNKNOWN_BOROUGH

# Unicode whitespace as the feed's sanitizer understands it: White_Space plus
# the four ASCII information separators U+001C..U+001F.
UNICODE_SPACE = r"[\s\x{1c}-\x{1f}]"
_EDGE_SPACE = rf"(?U)\A{UNICODE_SPACE}+|{UNICODE_SPACE}+\z"
_HAS_EDGE_SPACE = rf"(?U)\A{UNICODE_SPACE}|{UNICODE_SPACE}\z"

# Maximal runs of letters/digits, or of anything else.
_WORD_RUNS = r"[\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (tabs, newlines, no-break spaces)."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def has_edge_space(col: Column) -> Column:
    """True when the text starts or ends with Unicode whitespace."""
    return col.rlike(_HAS_EDGE_SPACE)


def truncate(col: Column, length: int) -> Column:
    """First ``length`` characters; NULL stays NULL."""
    return F.substring(col, 1, length)


def title_case(col: Column) -> Column:
    """Trim ASCII spaces, then capitalise every run of letters and digits.

    A word starts after any character that is not a letter or digit, so
    ``HEAT/HOT WATER`` becomes ``Heat/Hot Water`` and ``o'brien`` becomes
    ``O'Brien``.  Other characters are kept as they are; NULL stays NULL.
    """
    runs = F.regexp_extract_all(F.trim(col), F.lit(_WORD_RUNS), 0)
    capitalised = F.transform(
        runs,
        lambda run: F.when(
            run.rlike(r"\A[\p{L}\p{Nd}]"),
            F.concat(F.upper(F.substring(run, 1, 1)), F.lower(F.substring(run, 2, 1 << 30))),
        ).otherwise(run),
    )
    return F.when(col.isNotNull(), F.array_join(capitalised, ""))


def normalize_borough(col: Column, aliases: Mapping[str, str]) -> Column:
    """Map a raw borough spelling to its staged name; anything unknown, NULL included, is Unknown."""
    alias_map = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.coalesce(F.try_element_at(alias_map, F.upper(F.trim(col))), F.lit(UNKNOWN_BOROUGH))
