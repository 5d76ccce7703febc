"""Column expressions for the date text and the nature-and-value text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedframe.functions.text import WS, blank_to_empty, collapse_ws

_DATE = r"([0-9]{1,2}-[0-9]{1,2}-[0-9]{4})"

DATE_TAGS = {"registration": "R", "execution": "E", "presentation": "P"}


def tagged_date(text: Column, tag: str) -> Column:
    """Date text after the first ``(tag)`` that is followed by a date.

    The tag matches in any letter case and may be followed by whitespace,
    line breaks included. The date is ``d-M-yyyy`` with 1-2 digit day and
    month, returned as written: no padding and no calendar check. A tag not
    followed by a date is skipped. No match or NULL gives ``""``.
    """
    pattern = rf"(?i)\({tag}\){WS}*{_DATE}"
    return blank_to_empty(F.regexp_extract(text, pattern, 1))


def day_first_date(date_text: Column) -> Column:
    """Read ``d-M-yyyy`` text as a date; impossible or empty text is NULL."""
    parts = F.split(date_text, "-")
    iso = F.concat_ws(
        "-",
        parts.getItem(2),
        F.lpad(parts.getItem(1), 2, "0"),
        F.lpad(parts.getItem(0), 2, "0"),
    )
    return F.when(
        date_text.rlike(f"^{_DATE}$"), F.try_to_date(iso, "yyyy-MM-dd")
    )


def registration_date(text: Column) -> Column:
    """Registration date of a date text as a DATE, NULL when unusable."""
    return day_first_date(tagged_date(text, "R"))


def document_code(text: Column) -> Column:
    """The first four characters after leading whitespace, if all digits."""
    return blank_to_empty(F.regexp_extract(text, f"^{WS}*([0-9]{{4}})", 1))


def document_name(text: Column) -> Column:
    """Deed name between the four-digit code and ``Mkt.Value:``.

    The untrimmed text must start with exactly four digits and whitespace.
    The name is the shortest non-empty run without a line feed that ends
    where whitespace and ``Mkt.Value:`` (any case) follow, or at the end of
    the text (one final line feed allowed). Its whitespace is then collapsed.
    A leading space, a fifth digit or a name wrapped onto the next line before
    ``Mkt.Value:`` gives ``""``.
    """
    pattern = rf"(?di)^[0-9]{{4}}{WS}+(.+?)(?:{WS}+Mkt\.Value:|$)"
    return blank_to_empty(collapse_ws(F.regexp_extract(text, pattern, 1)))


def labelled_value(text: Column, label: str) -> Column:
    """Digits after ``label:`` with an optional ``Rs``/``Rs.``, commas removed.

    The label matches in any case; any digit grouping works and a fraction
    is dropped (``99.50`` gives ``99``). Leading zeros stay. No match or NULL
    gives ``""``.
    """
    pattern = rf"(?i){label}\.Value:{WS}*(?:Rs\.?)?{WS}*([0-9,]+)"
    digits = F.regexp_extract(text, pattern, 1)
    return blank_to_empty(F.regexp_replace(digits, ",", ""))


def market_value(text: Column) -> Column:
    return labelled_value(text, "Mkt")


def consideration_value(text: Column) -> Column:
    return labelled_value(text, "Cons")


def as_amount(value_text: Column) -> Column:
    """A digit string as BIGINT; empty or beyond 64 bits is NULL."""
    return value_text.try_cast("bigint")
