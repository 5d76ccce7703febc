"""How prices move from year to year, read from repeated sales of the same properties."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedframe.functions import document as Doc
from deedframe.functions.classify import transaction_class
from deedframe.operators.properties import DOCUMENT, ORDER, PROPERTY, dated_documents, documents_of_properties
from deedframe.operators.records import barrier


def resales(deeds: DataFrame, index: DataFrame) -> DataFrame:
    """Each sale of a property with the next one: ``office_code, year, later_year, growth`` (of the price, as a logarithm).

    Left out are sales without a date or price, sales of several properties at once,
    and resales within one calendar year.
    """
    nature = F.col("nature_value")
    columns = {"kind": transaction_class(Doc.document_name(nature)), "price": Doc.as_amount(Doc.consideration_value(nature))}
    sales = barrier(dated_documents(deeds, columns, ["nature_value"])).where("kind = 'Sales' and price > 0 and registration_date is not null")
    single = documents_of_properties(index).groupBy(*DOCUMENT).agg(F.min("property_id").alias("property_id"), F.count(F.lit(1)).alias("n")).where("n = 1")
    order = Window.partitionBy(*PROPERTY).orderBy(*ORDER)
    year = F.year("registration_date")
    pairs = sales.join(single, DOCUMENT).select(
        "office_code",
        year.alias("year"),
        F.lead(year).over(order).alias("later_year"),
        (F.log(F.lead("price").over(order)) - F.log("price")).alias("growth"),
    )
    return pairs.where("later_year > year")


def _levels(moves: pd.DataFrame) -> pd.DataFrame:
    """Least-squares price levels of one district, from the number and summed growth of its pairs of years."""
    years, ends = np.unique(moves[["year", "later_year"]].to_numpy(), return_inverse=True)
    early, late = ends.reshape(-1, 2).T
    links = np.zeros((len(years), len(years)))
    links[early, late] = links[late, early] = moves["pairs"]
    pairs = links.sum(axis=1)
    growth = np.bincount(late, moves["growth"], len(years)) - np.bincount(early, moves["growth"], len(years))

    joined = np.arange(len(years)) == 0
    while (more := joined | (links @ joined > 0)).sum() > joined.sum():
        joined = more
    rest = np.flatnonzero(joined)[1:]
    level = np.where(joined, 0.0, np.nan)
    level[rest] = np.linalg.solve((np.diag(pairs) - links)[np.ix_(rest, rest)], growth[rest])
    return pd.DataFrame({"district": moves["district"].iloc[0], "year": years, "pairs": pairs.astype(np.int64), "price_index": 100 * np.exp(level)})


def sale_price_index(deeds: DataFrame, index: DataFrame, offices: DataFrame) -> DataFrame:
    """Price index per district and year, 100 in the district's earliest year.

    Comparing each property only with itself keeps a changing mix of properties out of
    the index. The levels of the years are those that explain the growth between
    successive sales (:func:`resales`) with the least squared error. Columns:
    ``district, year, pairs`` (that begin or end in the year) and ``price_index``,
    NULL where no series of pairs leads to the earliest year.

    Spark sums the pairs by district and years; a district is then fitted from one row
    per pair of years.
    """
    moves = (
        resales(deeds, index)
        .groupBy("office_code", "year", "later_year")
        .agg(F.count(F.lit(1)).alias("pairs"), F.sum("growth").alias("growth"))
        .join(offices.select("office_code", "district"), "office_code")
        .groupBy("district", "year", "later_year")
        .agg(F.sum("pairs").alias("pairs"), F.sum("growth").alias("growth"))
    )
    return moves.groupBy("district").applyInPandas(_levels, "district string, year int, pairs long, price_index double")
