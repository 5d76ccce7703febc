"""Jobs about properties: statements, title, ownership and the property index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

import deedframe
from deedframe.operators import linkage, prices
from deedframe.operators import properties as P
from deedframe.session import ensure_checkpoint_dir, ship_package
from deedframe.sources.tables import read_deeds, read_offices, read_table


def encumbrance_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Per property, the numbered statement of every document registered on it."""
    return P.encumbrance_statements(read_deeds(spark, folder), read_table(spark, folder, "property_index"))


def title_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by people who, going by the register, don't hold the property."""
    return P.title_breaks(read_deeds(spark, folder), read_table(spark, folder, "property_index"))


def current_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Who owns each property now, and since which document."""
    return P.current_owners(read_deeds(spark, folder), read_table(spark, folder, "property_index"))


def match_unindexed_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """The property of each document that the property index misses, found by its description."""
    ensure_checkpoint_dir(spark)
    return linkage.match_unindexed(read_deeds(spark, folder), read_table(spark, folder, "property_index"))


def sale_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Price index per district and year from repeated sales of the same properties."""
    ship_package(spark, deedframe)
    return prices.sale_price_index(read_deeds(spark, folder), read_table(spark, folder, "property_index"), read_offices(spark, folder))
