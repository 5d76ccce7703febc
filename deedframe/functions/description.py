"""Column expressions that parse a property description.

A description is free text with labelled fields (``VILL/COL:``, ``W-B:``,
``SURVEY:``, ``PLOT:``, ``HOUSE:``, ``APARTMENT:``, ``BLOCK:``, ``FLAT:``,
``EXTENT:``, ``BUILT:``) and a boundary clause that lists the compass sides as
``[N] [S] [E] [W]``, usually after a word such as ``Boundaries:``.

The clause is found first: from its marker, or from the first side, up to the
first label after its last side. What stands before and after it is the field
text, which is cut at its labels; each piece is one field. Every step passes over
the text once, so a long description costs in proportion to its length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedframe.functions.text import NOT_WORD_AHEAD, WS
from deedframe.functions.vocab import FIELD_LABELS

_LABEL = "(?:" + "|".join(FIELD_LABELS) + ")"
_SIDE = r"\[ *[NSEW] *\]"
# A marker may be glued to the word before it, and its colon may stand apart.
_MARKER = "bound[a-z]{0,12} *:[ :]*"
_CLAUSE_START = rf"(?is)^(.*?)(?:{_MARKER}|(?={_SIDE}))(.*)$"

# These characters never occur in cleaned text.
_PIECE, _VALUE = "\u0001", "\u0002"
# A label counts with a colon, or without one if a number or single letter follows.
_FIELD_START = (
    f"(?i)(?<![\\p{{L}}\\p{{N}}_/-])({'|'.join(FIELD_LABELS)}){NOT_WORD_AHEAD}"
    "(?: *:[ :]*| +(?=[^ :]*[0-9][^ :]*(?: |$)|[A-Z](?: |$)))"
)


def clause_onwards(t: Column) -> Column:
    """The text from the boundary clause on, without its marker; ``""`` if there is none."""
    return F.regexp_extract(t, _CLAUSE_START, 2)


def text_before_clause(t: Column) -> Column:
    """The text in front of the boundary clause, or all of it if there is none."""
    return F.regexp_replace(t, rf"(?is)(?:{_MARKER}|(?={_SIDE})).*$", "")


def last_side(onwards: Column) -> Column:
    """Length of the text up to and with the last side tag; 0 without sides."""
    return F.length(F.regexp_extract(onwards, f"(?is)^.*{_SIDE}", 0))


def text_after_clause(onwards: Column, sides: Column) -> Column:
    """Fields written after the boundary clause, from their first label on."""
    tail = F.substring(onwards, sides + 1, F.length(onwards))
    return F.regexp_extract(tail, f"(?i)(?:^| ){_LABEL} *:.*$", 0)


def boundary_clause(onwards: Column, after: Column) -> Column:
    """The clause itself: sides and their text."""
    return F.trim(F.substring(onwards, F.lit(1), F.length(onwards) - F.length(after)))


def field_pieces(text: Column) -> Column:
    """The field text cut at its labels: an unlabelled start, then ``label, value`` pieces."""
    return F.split(F.regexp_replace(text, _FIELD_START, f"{_PIECE}$1{_VALUE}"), _PIECE)


def field_value(pieces: Column, label: str) -> Column:
    """The first value given for ``label`` that is not empty, else ``""``."""
    named = F.filter(pieces, lambda p: F.upper(F.substring_index(p, _VALUE, 1)) == label)
    values = F.transform(named, lambda p: F.trim(F.substring_index(p, _VALUE, -1)))
    return F.coalesce(F.get(F.filter(values, lambda v: v != ""), F.lit(0)), F.lit(""))


def leading_locality(pieces: Column) -> Column:
    """Text before the first label, which is the locality when that has no label of its own."""
    return F.when(F.size(pieces) > 1, F.trim(F.get(pieces, F.lit(0)))).otherwise("")


def area_text(value: Column) -> Column:
    """An area field as the unit readers expect it: no digit grouping, no space inside the unit."""
    return F.regexp_replace(F.regexp_replace(value, "(?<=[0-9]),(?=[0-9])", ""), "(?i)SQ\\. +", "SQ.")


def _format_two_decimals(x: Column) -> Column:
    return (
        F.when(x.isNull(), F.lit(""))
        .when(x == float("inf"), F.lit("inf"))
        .otherwise(F.call_function("format_number", x, F.lit("0.00")))
    )


def extent_square_feet(text: Column) -> Column:
    """Square yards written as ``<number>[ ]SQ[.]Yd`` as square feet.

    The leftmost run of ASCII digits and dots before the unit is read as a
    double and multiplied by 9, then printed with two decimals rounded from
    the exact binary value. A run that is not a number (``1.2.3``), another
    unit, or NULL gives ``""``.
    """
    digits = F.regexp_extract(F.coalesce(text, F.lit("")), f"(?i)([0-9.]+){WS}*SQ\\.?Yd", 1)
    return _format_two_decimals(digits.try_cast("double") * F.lit(9.0))


def built_square_feet(text: Column) -> Column:
    """Square feet written as ``<number>[ ]SQ[.][ ]FT`` with two decimals."""
    digits = F.regexp_extract(
        F.coalesce(text, F.lit("")), f"(?i)([0-9.]+){WS}*SQ\\.?{WS}*FT", 1
    )
    return _format_two_decimals(digits.try_cast("double"))
