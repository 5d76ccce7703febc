"""Transaction and property classes of a registration."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from deedframe.functions.description import field_value
from deedframe.functions.text import NOT_WORD_AHEAD, NOT_WORD_BEHIND, strip_ws
from deedframe.functions.vocab import LEASE_DEEDS, SALES_DEEDS


def transaction_class(deed_name: Column) -> Column:
    """``Sales``, ``Lease`` or ``Others`` from the trimmed deed name.

    The comparison is exact and case-sensitive; NULL, empty and unlisted
    names are ``Others``.
    """
    name = strip_ws(deed_name)
    return (
        F.when(name.isin(*SALES_DEEDS), F.lit("Sales"))
        .when(name.isin(*LEASE_DEEDS), F.lit("Lease"))
        .otherwise(F.lit("Others"))
    )


def property_class(pieces: Column) -> Column:
    """Flat, Shop, Apartment, House, Land or Others, from the fields that a description fills.

    ``pieces`` are the labelled pieces of the text around the boundary clause. A
    flat number makes a flat, and an apartment name without one an apartment
    building. Land is known by its plot or survey number, and a house number on
    surveyed land is a house. Without a survey number, premises described as a shop
    are a shop, and otherwise a house number makes a house. A description without
    any of these is ``Others``.
    """

    def given(label: str) -> Column:
        return field_value(pieces, label) != ""

    shop = F.exists(pieces, lambda p: p.rlike(f"(?i){NOT_WORD_BEHIND}shops?{NOT_WORD_AHEAD}"))
    return (
        F.when(given("FLAT"), "Flat")
        .when(given("APARTMENT"), "Apartment")
        .when(shop & ~given("SURVEY") & ~given("PLOT"), "Shop")
        .when(given("HOUSE"), "House")
        .when(given("PLOT") | given("SURVEY"), "Land")
        .otherwise("Others")
    )
