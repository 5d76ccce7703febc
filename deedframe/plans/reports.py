"""Registration volume, value and date reports, read from a table folder.

The report logic lives in :mod:`deedframe.operators.registry`; these jobs
bind it to the ``deed_rows`` and ``offices`` tables of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deedframe.operators import registry as G
from deedframe.plans import sql_fragments as S
from deedframe.sources.tables import read_deeds, read_offices


def registrations_by_office_month(spark: SparkSession, folder: str) -> DataFrame:
    """Records per office, registration month and transaction class."""
    return G.registrations_by_office_month(read_deeds(spark, folder))


def registrations_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Records and consideration from office to district to year to all."""
    return G.registrations_rollup(read_deeds(spark, folder), read_offices(spark, folder))


def office_daily_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Records per office and registration day, with the running total."""
    return G.office_daily_running_total(read_deeds(spark, folder))


def top_offices_by_consideration(spark: SparkSession, folder: str) -> DataFrame:
    """Per registration year, the five offices with the most consideration."""
    return G.top_offices_by_consideration(read_deeds(spark, folder))


def value_by_office_year(spark: SparkSession, folder: str) -> DataFrame:
    """Market and consideration statistics per office and registration year."""
    return G.value_by_office_year(read_deeds(spark, folder))


def undervalued_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Records declaring a consideration below their market value."""
    return G.undervalued_registrations(read_deeds(spark, folder))


def registration_lag_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Execution-to-registration lag per office."""
    return G.registration_lag_by_office(read_deeds(spark, folder))


def invalid_registration_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a usable registration date, with the reason."""
    return G.invalid_registration_dates(read_deeds(spark, folder))


def price_per_sqft_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Lower median consideration per built square foot, per office-year."""
    return G.price_per_sqft_by_office(read_deeds(spark, folder))


def office_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Every registered office with its registration volume and date range."""
    return G.office_activity(read_deeds(spark, folder), read_offices(spark, folder))


def telugu_text_by_office(spark: SparkSession, folder: str) -> DataFrame:
    """Per office, records whose description contains Telugu script."""
    return G.telugu_text_by_office(read_deeds(spark, folder))


def approx_distinct_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct documents per office and extract month."""
    return G.approx_distinct_documents(read_deeds(spark, folder))


def approx_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate market-value quartiles per office."""
    return G.approx_value_quantiles(read_deeds(spark, folder))


def approx_top_localities(spark: SparkSession, folder: str) -> DataFrame:
    """The most frequent localities per office, approximately."""
    return G.approx_top_localities(read_deeds(spark, folder))


# Reference SQL (DuckDB, tables as views) restating each job's result.
_BASE = f"WITH {S.RECORDS}, {S.DERIVED}"

MONTHLY_REGISTRATIONS_SQL = f"""
{_BASE}
SELECT office_code, CAST(date_trunc('month', reg_date) AS DATE) AS month,
       {S.transaction_type('doc_name')} AS transaction_type, count(*) AS records
FROM derived GROUP BY ALL
"""

REGISTRATION_ROLLUP_SQL = f"""
{_BASE}, d AS (
  SELECT CAST(year(reg_date) AS INTEGER) AS year, o.district, r.office_code, r.consideration
  FROM derived r LEFT JOIN offices o ON o.office_code = r.office_code)
SELECT CASE grouping(year, district, office_code) WHEN 0 THEN 'office' WHEN 1 THEN 'district'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, district, office_code, count(*) AS records,
       CAST(coalesce(sum(consideration), 0) AS BIGINT) AS consideration_total
FROM d GROUP BY ROLLUP (year, district, office_code)
"""

DAILY_RUNNING_TOTALS_SQL = f"""
{_BASE}, daily AS (
  SELECT office_code, reg_date AS day, count(*) AS records FROM derived WHERE reg_date IS NOT NULL GROUP BY ALL)
SELECT office_code, day, records,
       CAST(sum(records) OVER (PARTITION BY office_code ORDER BY day) AS BIGINT) AS running_total
FROM daily
"""

TOP_OFFICES_BY_CONSIDERATION_SQL = f"""
{_BASE}, totals AS (
  SELECT CAST(year(reg_date) AS INTEGER) AS year, office_code,
         CAST(coalesce(sum(consideration), 0) AS BIGINT) AS total, count(*) AS records
  FROM derived WHERE reg_date IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total DESC, office_code) AS INTEGER) AS rank
  FROM totals)
SELECT year, rank, office_code, total, records FROM ranked WHERE rank <= 5
"""

VALUES_BY_OFFICE_YEAR_SQL = f"""
{_BASE}
SELECT office_code, CAST(year(reg_date) AS INTEGER) AS year, count(*) AS records,
       count(market) AS with_market, count(consideration) AS with_consideration,
       CAST(coalesce(sum(market), 0) AS BIGINT) AS market_total,
       CAST(coalesce(sum(consideration), 0) AS BIGINT) AS consideration_total,
       avg(market) AS market_avg, avg(consideration) AS consideration_avg
FROM derived GROUP BY ALL
"""

UNDERVALUED_SQL = f"""
{_BASE}
SELECT record_id, office_code, market, consideration, consideration / market AS ratio
FROM derived
WHERE market IS NOT NULL AND consideration IS NOT NULL AND market > 0 AND consideration < market
"""

REGISTRATION_LAGS_SQL = f"""
{_BASE}, lags AS (
  SELECT office_code, CAST(reg_date - exe_date AS INTEGER) AS lag FROM derived
  WHERE reg_date IS NOT NULL AND exe_date IS NOT NULL)
SELECT office_code, count(*) AS records, avg(lag) AS avg_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag < 0) AS negative_lag_records
FROM lags GROUP BY office_code
"""

INVALID_REGISTRATION_DATES_SQL = f"""
{_BASE}, reasons AS (
  SELECT record_id, office_code, source_file,
         CASE WHEN {S.is_blank('deed_dates')} THEN 'missing_text'
              WHEN reg_text = '' THEN 'no_registration_date'
              WHEN reg_date IS NULL THEN 'impossible_date' END AS reason
  FROM derived)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""

MEDIAN_PRICE_PER_SQFT_SQL = f"""
{_BASE}, priced AS (
  SELECT d.office_code, CAST(year(d.reg_date) AS INTEGER) AS year,
         d.consideration / TRY_CAST(regexp_extract(r.property_description, '(?i)([0-9.]+){S.WS}*SQ\\.?{S.WS}*FT', 1) AS DOUBLE) AS price,
         TRY_CAST(regexp_extract(r.property_description, '(?i)([0-9.]+){S.WS}*SQ\\.?{S.WS}*FT', 1) AS DOUBLE) AS area
  FROM derived d JOIN records r USING (record_id)
  WHERE d.reg_date IS NOT NULL AND d.consideration > 0),
ok AS (SELECT * FROM priced WHERE area > 0),
ranked AS (
  SELECT office_code, year, price, row_number() OVER (PARTITION BY office_code, year ORDER BY price) AS pos,
         count(*) OVER (PARTITION BY office_code, year) AS n
  FROM ok)
SELECT office_code, year, n AS records, price AS median_price FROM ranked WHERE pos = CAST(ceil(n / 2) AS BIGINT)
"""

OFFICE_ACTIVITY_SQL = f"""
{_BASE}, per AS (
  SELECT office_code, count(*) AS records, min(reg_date) AS first_registration, max(reg_date) AS last_registration
  FROM derived GROUP BY office_code)
SELECT o.office_code, o.office_name, o.district, o.active, coalesce(p.records, 0) AS records,
       p.first_registration, p.last_registration, (NOT o.active AND coalesce(p.records, 0) > 0) AS inactive_with_records
FROM offices o LEFT JOIN per p ON p.office_code = o.office_code
"""

TELUGU_SHARE_SQL = f"""
WITH {S.RECORDS}
SELECT office_code, count(*) AS records,
       count(*) FILTER (WHERE coalesce(regexp_matches(property_description, '[\\x{{0C00}}-\\x{{0C7F}}]'), false)) AS telugu_records,
       count(*) FILTER (WHERE coalesce(regexp_matches(property_description, '[\\x{{0C00}}-\\x{{0C7F}}]'), false)) / count(*) AS share
FROM records GROUP BY office_code
"""
