"""Column expressions that parse the numbered, tagged party list.

A party text looks like ``1.(EX)NAME 2.(CL)NAME``. Line breaks fall anywhere, so
the text is read as one line. An entry starts at its number; where numbers are
missing, at its role tag. A tag may also follow the name. Registry exports
sometimes write the whole list twice; a party is listed once per side.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedframe.functions.text import collapse_ws, once
from deedframe.functions.vocab import PARTY_TAGS, SELLER_TAGS

# These characters never occur in cleaned text.
_ENTRY = "\u0001"
_KNOWN_TAG = f"\\(({'|'.join(PARTY_TAGS)})\\)"
# A number may be glued to the name before it if a tag follows, as in "RAO2.(CL)SITA".
_NUMBER = r"(?:^| |(?<=\)))[0-9]{1,4}\.(?![0-9]) *|[0-9]{1,4}\. *(?=\([A-Za-z]{2}\))"


# Everything of an entry up to its end, with its first known tag as the group, if it has one.
_FIRST_TAG = f"(?i)[^(\u0001]*+(?:(?!{_KNOWN_TAG})\\([^(\u0001]*+)*+(?:{_KNOWN_TAG}[^\u0001]*+)?"


def entries(text: Column) -> Column:
    """The list's entries in order, without their numbers."""
    numbered = F.regexp_replace(collapse_ws(F.coalesce(text, F.lit(""))), _NUMBER, _ENTRY)
    # Few lists have a tag after a name; only those are looked at entry by entry.
    cut = once(numbered, lambda t: F.when(t.rlike(f"(?i)[^ )\u0001] ?{_KNOWN_TAG}"), _cut_at_tags(t)).otherwise(t))
    return F.filter(F.split(cut, _ENTRY), lambda e: F.trim(e) != "")


def _cut_at_tags(numbered: Column) -> Column:
    """In an entry that starts with a tag, a further tag after a name starts an entry without number."""
    apart = F.transform(
        F.split(numbered, _ENTRY),
        lambda e: F.when(
            e.rlike(r"^ *\([A-Za-z]{2}\)"), F.regexp_replace(e, rf"(?i)(?<=[^ )]) *(?={_KNOWN_TAG} *[^ (])", _ENTRY)
        ).otherwise(e),
    )
    return F.array_join(apart, _ENTRY)


def tagged_parties(entries: Column) -> Column:
    """Array of parties ``struct(position, tag, side, name, key)``.

    ``position`` is the entry's 1-based place in the list, ``tag`` its first
    known role tag in upper case, ``side`` ``seller`` or ``buyer``, ``name`` the
    whole name and ``key`` its duplicate key (upper case; letters, digits and
    ``_`` only). Entries without a known tag or a name are left out, and so is a
    party that the same side already has.
    """
    # Each pattern passes over the whole list once rather than over every entry.
    def read(text: Column) -> Column:
        names = F.regexp_replace(text, f"(?i)(?: ?{_KNOWN_TAG})+ ?", " ")
        return once(
            names,
            lambda n: F.arrays_zip(
                F.split(F.upper(F.regexp_replace(text, _FIRST_TAG, "$1")), _ENTRY).alias("tag"),
                F.split(n, _ENTRY).alias("name"),
                F.split(F.regexp_replace(F.upper(n), f"[^\\p{{L}}\\p{{N}}_{_ENTRY}]+", ""), _ENTRY).alias("key"),
            ),
        )

    placed = F.transform(
        once(F.array_join(entries, _ENTRY), read),
        lambda p, i: F.struct(
            (i + 1).alias("position"),
            p["tag"].alias("tag"),
            F.when(p["tag"].isin(*SELLER_TAGS), F.lit("seller")).otherwise(F.lit("buyer")).alias("side"),
            F.trim(p["name"]).alias("name"),
            p["key"].alias("key"),
        ),
    )
    named = F.filter(placed, lambda p: (p["tag"] != "") & (p["name"] != ""))
    return once(
        named,
        lambda parties: _first_of_each(
            parties, lambda p: F.concat_ws(" ", p["side"], F.when(p["key"] != "", p["key"]).otherwise(p["name"]))
        ),
    )


def _first_of_each(parties: Column, key: Callable[[Column], Column]) -> Column:
    """The first party of each ``key``, in order."""
    return once(
        F.transform(parties, key),
        lambda keys: F.filter(parties, lambda p, i: F.array_position(keys, F.get(keys, i)) == i + 1),
    )


def party_entries(text: Column) -> Column:
    """Both steps in one expression."""
    return tagged_parties(entries(text))


def distinct_names(entries: Column, side: str) -> Column:
    """Names of one side, the first spelling per duplicate key, in order.

    Empty keys are dropped. Each side is deduplicated on its own, so one name
    can appear as both seller and buyer.
    """
    own = F.filter(entries, lambda p: (p["side"] == side) & (p["key"] != ""))
    return F.transform(once(own, lambda parties: _first_of_each(parties, lambda p: p["key"])), lambda p: p["name"])
