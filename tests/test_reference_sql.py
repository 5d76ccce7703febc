"""Every job with a fixed result equals its DuckDB reference SQL at sf0.01."""

import pytest
from pyspark.sql import functions as F

from deedframe.plans import audits, documents, extraction, loads, parties, reports
from deedframe.sources.tables import read_deeds
from tests.compare import assert_same

CASES = {
    "normalize_description": (extraction.normalize_description, extraction.NORMALIZED_DESCRIPTIONS_SQL),
    "normalize_party_text": (extraction.normalize_party_text, extraction.NORMALIZED_PARTY_TEXTS_SQL),
    "convert_extent": (extraction.convert_extent, extraction.EXTENT_SQUARE_FEET_SQL),
    "convert_built": (extraction.convert_built, extraction.BUILT_SQUARE_FEET_SQL),
    "extract_dates": (extraction.extract_dates, extraction.DATE_TEXTS_SQL),
    "extract_document_type": (extraction.extract_document_type, extraction.DEED_CODES_AND_NAMES_SQL),
    "extract_values": (extraction.extract_values, extraction.DEED_VALUES_SQL),
    "classify_transaction": (extraction.classify_transaction, extraction.TRANSACTION_TYPES_SQL),
    "transaction_summary": (extraction.transaction_summary, extraction.TRANSACTION_COUNTS_SQL),
    "deed_type_catalog": (extraction.deed_type_catalog, extraction.DEED_TYPE_COUNTS_SQL),
    "unknown_deed_names": (extraction.unknown_deed_names, extraction.UNKNOWN_DEED_NAME_COUNTS_SQL),
    "registrations_by_office_month": (reports.registrations_by_office_month, reports.MONTHLY_REGISTRATIONS_SQL),
    "registrations_rollup": (reports.registrations_rollup, reports.REGISTRATION_ROLLUP_SQL),
    "office_daily_running_total": (reports.office_daily_running_total, reports.DAILY_RUNNING_TOTALS_SQL),
    "top_offices_by_consideration": (reports.top_offices_by_consideration, reports.TOP_OFFICES_BY_CONSIDERATION_SQL),
    "value_by_office_year": (reports.value_by_office_year, reports.VALUES_BY_OFFICE_YEAR_SQL),
    "undervalued_registrations": (reports.undervalued_registrations, reports.UNDERVALUED_SQL),
    "registration_lag_by_office": (reports.registration_lag_by_office, reports.REGISTRATION_LAGS_SQL),
    "invalid_registration_dates": (reports.invalid_registration_dates, reports.INVALID_REGISTRATION_DATES_SQL),
    "price_per_sqft_by_office": (reports.price_per_sqft_by_office, reports.MEDIAN_PRICE_PER_SQFT_SQL),
    "office_activity": (reports.office_activity, reports.OFFICE_ACTIVITY_SQL),
    "telugu_text_by_office": (reports.telugu_text_by_office, reports.TELUGU_SHARE_SQL),
    "detect_double_loads": (loads.detect_double_loads, loads.DOUBLE_LOADS_SQL),
    "reconcile_batch_counts": (loads.reconcile_batch_counts, loads.BATCH_RECONCILIATION_SQL),
    "record_lineage": (loads.record_lineage, loads.RECORD_LINEAGE_SQL),
    "unknown_office_rows": (loads.unknown_office_rows, loads.UNKNOWN_OFFICE_ROWS_SQL),
    "data_quality_by_file": (loads.data_quality_by_file, loads.FILE_QUALITY_SQL),
    "late_registrations": (loads.late_registrations, loads.LATE_REGISTRATIONS_SQL),
    "ingest_deed_rows": (loads.ingest_deed_rows, loads.VALID_ROWS_SQL),
    "write_registrations_by_office_year": (loads.write_registrations_by_office_year, loads.ROWS_BY_OFFICE_YEAR_SQL),
    "current_registrations": (documents.current_registrations, documents.CURRENT_DOCUMENTS_SQL),
    "registration_history": (documents.registration_history, documents.DOCUMENT_HISTORY_SQL),
    "missing_document_numbers": (documents.missing_document_numbers, documents.MISSING_DOCUMENT_NUMBERS_SQL),
    "duplicate_documents": (documents.duplicate_documents, documents.DUPLICATE_DOCUMENTS_SQL),
    "value_changes_between_extracts": (documents.value_changes_between_extracts, documents.VALUE_CHANGES_SQL),
    "repeated_property_descriptions": (documents.repeated_property_descriptions, documents.REPEATED_DESCRIPTIONS_SQL),
    "latest_audit_label": (audits.latest_audit_label, audits.LATEST_AUDIT_LABELS_SQL),
    "audit_conflicts": (audits.audit_conflicts, audits.AUDIT_CONFLICTS_SQL),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_dir, name, folder_name):
    job, sql = CASES[name]
    folder = f"{data_dir}/{folder_name}"
    assert_same(job(spark, folder), folder, sql)


def test_each_buyer_in_a_resale_chain_sells_next(spark, data_dir):
    """The smaller tables hold few resale chains, so the larger one is read."""
    folder = f"{data_dir}/sf0.1"
    rows = parties.property_resale_chains(spark, folder).collect()
    ids = {r.bought_record_id for r in rows} | {r.sold_record_id for r in rows}
    deeds = parties.tagged_parties(read_deeds(spark, folder).where(F.col("record_id").isin(*ids)))
    sides = {(r.record_id, r.side, r.party_key) for r in deeds.collect()}
    assert rows and len({(r.bought_record_id, r.party_key) for r in rows}) == len(rows)
    for r in rows:
        assert (r.bought_record_id, "buyer", r.party_key) in sides
        assert (r.sold_record_id, "seller", r.party_key) in sides
        assert (r.bought_on, r.bought_record_id) < (r.sold_on, r.sold_record_id)
        assert r.chain <= min(r.bought_record_id, r.sold_record_id)
