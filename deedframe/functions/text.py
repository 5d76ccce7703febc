"""Whitespace and word-character handling shared by every extractor.

The registry text is cleaned with Unicode-aware rules: a whitespace character
is anything Unicode calls white space plus the four information separators
U+001C..U+001F, and a word character is a letter, a number or ``_``.
Java's ``\\s`` and ``\\w`` are ASCII-only, so the classes are spelled out here
and every pattern in the package builds on them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace without the line feed: tab, VT, FF, CR, U+001C..U+001F, space,
# NEL, no-break space and the Unicode space separators.
_WS_NO_LF_CHARS = (
    r"\t\u000B\f\r\u001C-\u001F\u0020\u0085\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000"
)

WS_NO_LF = "[" + _WS_NO_LF_CHARS + "]"
WS = "[\\n" + _WS_NO_LF_CHARS + "]"
_WS_NO_SPACE = "[\\n" + _WS_NO_LF_CHARS.replace(r"\u0020", "") + "]"
NOT_WS = "[^\\n" + _WS_NO_LF_CHARS + "]"

WORD = r"[\p{L}\p{N}_]"
NOT_WORD_BEHIND = r"(?<![\p{L}\p{N}_])"
NOT_WORD_AHEAD = r"(?![\p{L}\p{N}_])"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    An expression that is used inside a lambda over an array would be computed
    again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def blank_to_empty(col: Column) -> Column:
    """NULL becomes the empty string; everything else is unchanged."""
    return F.coalesce(col, F.lit(""))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.regexp_replace(col, f"^{WS}+|{WS}+$", "")


def is_blank(col: Column) -> Column:
    """True when the text is NULL or holds only whitespace."""
    return col.isNull() | ~col.rlike(NOT_WS)


def collapse_ws(col: Column) -> Column:
    """Every whitespace run becomes one space; the ends are trimmed.

    NULL stays NULL. Applying it twice equals applying it once.
    """
    # Single spaces stay as they are, so only the odd runs are matched.
    return F.trim(F.regexp_replace(col, f"{_WS_NO_SPACE}{WS}*| {WS}+", " "))


def normalize_one_line(col: Column) -> Column:
    """One-line form of a description.

    Any spelling of the locality label (``vill / col``, ``Vill/Col``) becomes
    ``VILL/COL``, even inside longer words; then whitespace is collapsed.
    """
    unified = F.regexp_replace(col, f"(?i)VILL{WS}*/{WS}*COL", "VILL/COL")
    return collapse_ws(unified)


def normalize_lines(col: Column) -> Column:
    """Clean whitespace within each line, keeping every line feed.

    Inside a line each whitespace run (CR included) becomes one space and the
    line is trimmed; empty lines survive, so the line count never changes.
    NULL stays NULL.
    """
    spaced = F.regexp_replace(col, f"{WS_NO_LF}+", " ")
    return F.regexp_replace(spaced, "(?dm)^ | $", "")
