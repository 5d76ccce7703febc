"""Market values learned from what is registered about a property.

The model is a linear regression of the logarithm of the market value on the land
and built-up areas (each for flats, houses, plots and other properties, with its
square), the year and the office. Records are dealt to folds by document, and each
fold is estimated by a model that was fitted on the others. So an estimate never
depends on the value that its own document states, and comparing estimates with
stated values is a cross-validation.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deedframe.functions import document as Doc
from deedframe.operators.extract import AREA_FIELDS, extract_property_fields
from deedframe.operators.records import doc_key
from deedframe.operators.registry import lower_median_by_group
from deedframe.session import ensure_checkpoint_dir
from deedframe.sources.tables import read_deeds

FOLDS = 5
KIND_FIELDS = {"flat": ["APARTMENT", "FLAT"], "house": ["HOUSE"], "plot": ["PLOT"]}
#: Areas and years are counted from a usual one, so that their squares stay small.
USUAL_LOG_AREA, USUAL_YEAR = 7.0, 2020

log = logging.getLogger(__name__)


def _features(fields: dict[str, Column], day: Column) -> dict[str, Column]:
    kind = F.lit("other")
    for name, parts in reversed(KIND_FIELDS.items()):
        kind = F.when(F.concat(*(fields[p] for p in parts)) != "", name).otherwise(kind)
    found = {}
    for n, area in enumerate(AREA_FIELDS):
        size = F.log(F.nullif(fields[area].try_cast("double"), F.lit(0.0))) - USUAL_LOG_AREA
        for name in [*KIND_FIELDS, "other"]:
            own = F.when(kind == name, size)
            found |= {
                f"{name}{n}": F.coalesce(own, F.lit(0.0)),
                f"{name}{n}_squared": F.coalesce(own * own, F.lit(0.0)),
                f"{name}{n}_known": own.isNotNull().cast("double"),
            }
    years = F.coalesce((F.year(day) - USUAL_YEAR) / 10, F.lit(0.0))
    return found | {"years": years, "years_squared": years * years, "dated": day.isNotNull().cast("double")}


def described_values(deeds: DataFrame) -> tuple[DataFrame, list[str]]:
    """One row per record with its market value, fold and features, and the features' names.

    ``market`` is null if it is missing, zero or beyond 64 bits.
    """
    texts = deeds.select("record_id", "office_code", "doc_no", "property_description", "deed_dates", "nature_value")
    names = {f: f"f{i}" for i, f in enumerate([p for parts in KIND_FIELDS.values() for p in parts] + AREA_FIELDS)}
    parsed = extract_property_fields(texts, "property_description", names=names)
    features = _features({f: F.col(c) for f, c in names.items()}, Doc.registration_date(F.col("deed_dates")))
    market = Doc.as_amount(Doc.market_value(F.col("nature_value")))
    # A record without a document number is a document of its own.
    document = F.coalesce(F.nullif(doc_key(F.col("doc_no")), F.lit("")), F.concat(F.lit("#"), F.col("record_id")))
    rows = parsed.select(
        "record_id",
        "office_code",
        F.when(market > 0, market).alias("market"),
        F.pmod(F.xxhash64("office_code", document), F.lit(FOLDS)).cast("int").alias("fold"),
        *(c.alias(n) for n, c in features.items()),
    )
    return rows.distinct(), list(features)


def estimate(values: DataFrame, features: list[str]) -> DataFrame:
    """``record_id, office_code, fold, market, estimated_value`` for rows of :func:`described_values`.

    A fold whose other folds state no value is estimated at 1.
    """
    encoded = Pipeline(
        stages=[
            StringIndexer(inputCol="office_code", outputCol="office", handleInvalid="keep", stringOrderType="alphabetAsc"),
            OneHotEncoder(inputCol="office", outputCol="offices", dropLast=False),
            VectorAssembler(inputCols=[*features, "offices"], outputCol="features"),
        ]
    )
    ready = encoded.fit(values).transform(values).withColumn("label", F.log("market"))
    estimates = None
    for fold in range(FOLDS):
        others, own = ready.where((F.col("fold") != fold) & F.col("market").isNotNull()), ready.where(F.col("fold") == fold)
        if others.isEmpty():
            own = own.withColumn("prediction", F.lit(0.0))
        else:
            own = LinearRegression(regParam=0.001, solver="normal").fit(others).transform(own)
        estimates = own if estimates is None else estimates.unionByName(own)
    value = F.greatest(F.round(F.exp("prediction")), F.lit(1.0))
    return estimates.select("record_id", "office_code", "fold", "market", value.alias("estimated_value"))


def mean_errors(estimates: DataFrame) -> DataFrame:
    """Mean errors of the estimates and of a plain guess: ``fold, records, model_error, office_median_error``.

    An error is the absolute logarithm of estimate over stated value. The plain guess
    is the median of the record's office in the other folds, or of all offices if it
    has none there. A last row, fold null, covers all folds.
    """
    stated = estimates.where("market is not null")
    error = F.abs(F.log(F.col("estimated_value") / F.col("market")))
    # Each value counts in the medians of all folds but its own.
    spread = stated.select("office_code", "market", "fold", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1))).alias("for_fold"))
    others = spread.where("fold <> for_fold").drop("fold").withColumnRenamed("for_fold", "fold")
    by_office = lower_median_by_group(others, ["fold", "office_code"], "market").select("fold", "office_code", F.col("median").alias("office"))
    overall = lower_median_by_group(others, ["fold"], "market").select("fold", F.col("median").alias("overall"))
    guessed = stated.join(by_office, ["fold", "office_code"], "left").join(F.broadcast(overall), "fold", "left")
    plain = F.abs(F.log(F.coalesce("office", "overall") / F.col("market")))
    return guessed.rollup("fold").agg(
        F.count(F.lit(1)).alias("records"), F.avg(error).alias("model_error"), F.avg(plain).alias("office_median_error")
    )


def _estimates(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    values, features = described_values(read_deeds(spark, folder))
    return estimate(values.checkpoint(), features).checkpoint()


def estimate_market_values(spark: SparkSession, folder: str) -> DataFrame:
    """Stated and estimated market value of every record; both mean errors are logged."""
    estimates = _estimates(spark, folder)
    for row in mean_errors(estimates).where("fold is null").collect():
        log.info("mean error %.3f, office medians %.3f, over %d records", row.model_error, row.office_median_error, row.records)
    return estimates.select("record_id", "market", "estimated_value")


def market_value_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold mean errors of the estimated market values and of office medians."""
    return mean_errors(_estimates(spark, folder))
