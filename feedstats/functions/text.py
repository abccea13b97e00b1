"""Text columns: client platform, country code and keyword tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedstats import schemas

# The client anchor pattern; group 1 is the platform name. Case-sensitive,
# and "." stops at line breaks, so a label split over lines gives no match.
PLATFORM_PATTERN = "<a href.*?>(.*)</a>"

# A token is a maximal run of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def extract_platform(source: Column | str) -> Column:
    """Group 1 of the first anchor match; '' without a match, NULL for NULL.

    HTML entities stay encoded, and two anchors in one source give the greedy
    span between the first opening and the last closing tag.
    """
    return F.regexp_extract(_c(source), PLATFORM_PATTERN, 1)


def country_or_none(place: Column | str) -> Column:
    """The place's country code, or 'none' without a place or a code."""
    return F.coalesce(_c(place).getField("country_code"), F.lit(schemas.NO_COUNTRY))


def tokens(text: Column | str) -> Column:
    """Lower-cased tokens of a text, in order (NULL for a NULL text)."""
    return F.regexp_extract_all(F.lower(_c(text)), F.lit(TOKEN_PATTERN), F.lit(0))
