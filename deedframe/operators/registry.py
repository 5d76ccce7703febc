"""Registration volume and value reports over loaded deed rows.

Every report derives its few columns in the scan stage, deduplicates that
narrow projection by record, and aggregates with Spark's partial (map-side)
aggregation, so a dominant office only adds rows to partial aggregates and
never a hot task. Windows run only on already aggregated, small tables
(one row per office and day or per office and year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedframe.operators.records import barrier, derive


def registrations_by_office_month(deeds: DataFrame) -> DataFrame:
    """Records per office, registration month and transaction class."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_date", "transaction_type"]).distinct()
    return rec.groupBy(
        "office_code", F.trunc("registration_date", "month").alias("month"), "transaction_type"
    ).agg(F.count(F.lit(1)).alias("records"))


def registrations_rollup(deeds: DataFrame, offices: DataFrame) -> DataFrame:
    """Records and consideration rolled up office -> district -> year -> all.

    Records are first counted per (year, office); the district is joined to
    that small table, whose office_code is unique, and only then rolled up.
    """
    rec = derive(deeds, ["record_id", "office_code"], ["registration_year", "consideration"]).distinct()
    per_office = rec.groupBy(F.col("registration_year").alias("year"), "office_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum("consideration"), F.lit(0)).cast("bigint").alias("consideration_total"),
    )
    with_district = per_office.join(offices.select("office_code", "district"), "office_code", "left")
    level = (
        F.when(F.grouping_id() == 0, F.lit("office"))
        .when(F.grouping_id() == 1, F.lit("district"))
        .when(F.grouping_id() == 3, F.lit("year"))
        .otherwise(F.lit("all"))
    )
    return with_district.rollup("year", "district", "office_code").agg(
        level.alias("level"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("consideration_total").cast("bigint").alias("consideration_total"),
    ).select("level", F.col("year").cast("int"), "district", "office_code", "records", "consideration_total")


def office_daily_running_total(deeds: DataFrame) -> DataFrame:
    """Records per office and registration day with the running total."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_date"]).distinct()
    daily = (
        rec.where(F.col("registration_date").isNotNull())
        .groupBy("office_code", F.col("registration_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )
    upto = Window.partitionBy("office_code").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("running_total", F.sum("records").over(upto).cast("bigint"))


def top_offices_by_consideration(deeds: DataFrame, top: int = 5) -> DataFrame:
    """Per registration year, the offices with the largest consideration."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_year", "consideration"]).distinct()
    totals = (
        rec.where(F.col("registration_year").isNotNull())
        .groupBy(F.col("registration_year").alias("year"), "office_code")
        .agg(
            F.coalesce(F.sum("consideration"), F.lit(0)).cast("bigint").alias("total"),
            F.count(F.lit(1)).alias("records"),
        )
    )
    order = Window.partitionBy("year").orderBy(F.desc("total"), F.asc("office_code"))
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select(
        F.col("year").cast("int"), F.col("rank").cast("int"), "office_code", "total", "records"
    )


def value_by_office_year(deeds: DataFrame) -> DataFrame:
    """Market and consideration statistics per office and registration year."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_year", "market", "consideration"]).distinct()
    return rec.groupBy("office_code", F.col("registration_year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count("market").alias("with_market"),
        F.count("consideration").alias("with_consideration"),
        F.coalesce(F.sum("market"), F.lit(0)).cast("bigint").alias("market_total"),
        F.coalesce(F.sum("consideration"), F.lit(0)).cast("bigint").alias("consideration_total"),
        F.avg("market").cast("double").alias("market_avg"),
        F.avg("consideration").cast("double").alias("consideration_avg"),
    )


def undervalued_registrations(deeds: DataFrame) -> DataFrame:
    """Records whose consideration is below a positive market value."""
    rec = derive(deeds, ["record_id", "office_code"], ["market", "consideration"]).distinct()
    low = rec.where(
        F.col("market").isNotNull()
        & F.col("consideration").isNotNull()
        & (F.col("market") > 0)
        & (F.col("consideration") < F.col("market"))
    )
    return low.withColumn("ratio", (F.col("consideration") / F.col("market")).cast("double"))


def registration_lag_by_office(deeds: DataFrame) -> DataFrame:
    """Days from execution to registration per office."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_date", "execution_date"]).distinct()
    lag = rec.where(F.col("registration_date").isNotNull() & F.col("execution_date").isNotNull()).withColumn(
        "lag", F.datediff("registration_date", "execution_date")
    )
    return lag.groupBy("office_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("lag").cast("double").alias("avg_lag_days"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag") < 0).alias("negative_lag_records"),
    )


def invalid_registration_dates(deeds: DataFrame) -> DataFrame:
    """Records without a usable registration date, with the reason."""
    from deedframe.functions.text import is_blank

    rec = derive(
        deeds.withColumn("_blank", is_blank(F.col("deed_dates"))),
        ["record_id", "office_code", "source_file", "_blank"],
        ["registration_text", "registration_date"],
    ).distinct()
    reason = (
        F.when(F.col("_blank"), F.lit("missing_text"))
        .when(F.col("registration_text") == "", F.lit("no_registration_date"))
        .when(F.col("registration_date").isNull(), F.lit("impossible_date"))
    )
    return (
        rec.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("record_id", "office_code", "source_file", "reason")
    )


#: Groups up to which their medians' brackets are broadcast.
BROADCAST_GROUPS = 100_000


def lower_median_by_group(df: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest ``value``) per group.

    Columns: ``keys``, ``records`` (n) and ``median``. A group is never
    sorted whole in one task, so a group holding a large share of all rows
    stays cheap:

    1. One aggregate, combined map-side, gives each group's size and a
       quantile sketch bracket ``[lo, hi]`` around the median rank
       (``percentile_approx`` with rank error at most n / ``accuracy``).
    2. A second aggregate counts the values below ``lo``; only the values
       inside the bracket, about 4n / ``accuracy`` of them, are ranked, and
       the median is the (k - below)-th of them.
    3. A group whose bracket missed the median (possible only for tiny
       groups) is ranked whole; such groups are small by construction.

    The groups' brackets are sent to the values if they are few enough, so that
    no values move and a large group is not gathered to meet its own bracket.
    The values are read up to four times, so the narrow input (keys and
    value only) is checkpointed once rather than derived again each time.
    """
    from deedframe.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    df = df.select(*keys, value).checkpoint()
    eps = 1.0 / accuracy
    q = F.percentile_approx(value, [max(0.0, 0.5 - 2 * eps), min(1.0, 0.5 + 2 * eps)], accuracy)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("records"), q.alias("_b")).select(
        *keys,
        "records",
        F.ceil(F.col("records") / 2).alias("_k"),
        F.col("_b")[0].alias("_lo"),
        F.col("_b")[1].alias("_hi"),
    )
    sizes = sizes.checkpoint()
    sent = F.broadcast if sizes.count() <= BROADCAST_GROUPS else lambda groups: groups
    v = F.col(value)
    counted = df.join(sent(sizes), keys).groupBy(*keys, "records", "_k", "_lo", "_hi").agg(
        F.count_if(v < F.col("_lo")).alias("_below"),
        F.count_if((v >= F.col("_lo")) & (v <= F.col("_hi"))).alias("_inside"),
    )
    fits = (F.col("_below") < F.col("_k")) & (F.col("_k") <= F.col("_below") + F.col("_inside"))
    brackets = counted.withColumn("_fits", fits).checkpoint()
    inside = (
        df.join(sent(brackets.where("_fits")), keys)
        .where((v >= F.col("_lo")) & (v <= F.col("_hi")))
        .withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(value)) + F.col("_below"))
        .where(F.col("_pos") == F.col("_k"))
    )
    missed = (
        df.join(sent(brackets.where(~F.col("_fits"))), keys)
        .withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(value)))
        .where(F.col("_pos") == F.col("_k"))
    )
    cols = [*keys, "records", F.col(value).alias("median")]
    return inside.select(*cols).unionByName(missed.select(*cols))


def price_per_sqft_by_office(deeds: DataFrame) -> DataFrame:
    """Lower median of consideration per built square foot, per office-year.

    Records need a registration date, a consideration above 0 and a built
    area above 0. The median is exact, found by
    :func:`lower_median_by_group` without sorting any group whole.
    """
    rec = derive(
        deeds, ["record_id", "office_code"], ["registration_year", "consideration", "built_area"]
    ).distinct()
    priced = rec.where(
        F.col("registration_year").isNotNull()
        & (F.col("consideration") > 0)
        & (F.col("built_area") > 0)
    ).select(
        "office_code",
        F.col("registration_year").cast("int").alias("year"),
        (F.col("consideration") / F.col("built_area")).alias("price"),
    )
    medians = lower_median_by_group(priced, ["office_code", "year"], "price")
    return medians.select("office_code", "year", "records", F.col("median").alias("median_price"))


def office_activity(deeds: DataFrame, offices: DataFrame) -> DataFrame:
    """Every registered office with its volume and registration date range."""
    rec = derive(deeds, ["record_id", "office_code"], ["registration_date"]).distinct()
    per_office = rec.groupBy("office_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("registration_date").alias("first_registration"),
        F.max("registration_date").alias("last_registration"),
    )
    joined = offices.select("office_code", "office_name", "district", "active").join(
        per_office, "office_code", "left"
    )
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    return joined.select(
        "office_code",
        "office_name",
        "district",
        "active",
        records.alias("records"),
        "first_registration",
        "last_registration",
        ((~F.col("active")) & (records > 0)).alias("inactive_with_records"),
    )


def telugu_text_by_office(deeds: DataFrame) -> DataFrame:
    """Per office, records whose description contains Telugu script."""
    rec = deeds.select(
        "record_id",
        "office_code",
        F.coalesce(F.col("property_description").rlike("[\\u0C00-\\u0C7F]"), F.lit(False)).alias("telugu"),
    ).distinct()
    return (
        rec.groupBy("office_code")
        .agg(F.count(F.lit(1)).alias("records"), F.count_if("telugu").alias("telugu_records"))
        .withColumn("share", (F.col("telugu_records") / F.col("records")).cast("double"))
    )


def approx_distinct_documents(deeds: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct documents per office and UTC extract month.

    HyperLogLog++ sketches are merged map-side, so repeated loads and
    re-extracts of a document never raise the estimate and nothing is
    shuffled but the sketches; no deduplication pass is needed.
    """
    from deedframe.operators.records import doc_key, utc_month

    docs = deeds.select("office_code", utc_month(F.col("extracted_at")).alias("month"), doc_key(F.col("doc_no")).alias("k"))
    return (
        docs.where(F.col("k").isNotNull() & (F.col("k") != ""))
        .groupBy("office_code", "month")
        .agg(F.approx_count_distinct("k", rsd).cast("bigint").alias("documents_estimate"))
    )


def approx_value_quantiles(deeds: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of market value per office.

    ``percentile_approx`` keeps a bounded summary per office, so its memory
    does not grow with the office's size; each quartile is a value that
    occurs in the office, within ``1/accuracy`` of its exact rank.
    """
    rec = derive(deeds, ["record_id", "office_code"], ["market"]).distinct()
    q = F.percentile_approx("market", [0.25, 0.5, 0.75], accuracy)
    return (
        rec.where(F.col("market").isNotNull())
        .groupBy("office_code")
        .agg(F.count(F.lit(1)).alias("records_with_value"), q.alias("q"))
        .select(
            "office_code",
            "records_with_value",
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def approx_top_localities(deeds: DataFrame, top: int = 10) -> DataFrame:
    """The most frequent localities per office, from the locality field.

    Localities are upper-cased with whitespace collapsed and counted per
    office over distinct records. The counts are exact: the aggregate
    combines map-side, so a large office adds only partial rows, and the
    rank filter on ``row_number`` is planned as a per-partition group limit
    before the shuffle, so only local leaders move. Returns, per office, the
    ``top`` localities by records (ties by name).
    """
    from deedframe.operators.extract import extract_property_fields
    from deedframe.sources.tables import unique_records

    records = unique_records(deeds.select("record_id", "office_code", "property_description"))
    fields = extract_property_fields(records, "property_description", names={"VILL/COL": "_loc"}, areas=False)
    locality = F.upper(F.regexp_replace(F.col("_loc"), "\\s+", " "))
    named = barrier(fields.select("office_code", locality.alias("locality"))).where(F.col("locality") != "")
    counts = named.groupBy("office_code", "locality").agg(F.count(F.lit(1)).alias("records"))
    order = Window.partitionBy("office_code").orderBy(F.desc("records"), F.asc("locality"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("office_code", F.col("rank").cast("int"), "locality", "records")
