"""Jobs compared with reference SQL run by DuckDB over the same tables (sf0.01)."""

import math

import duckdb
import pytest

from regnest.plans import (
    accounts, companies, companies_sql, extracts, filings, filings_sql, graphs, register, register_sql, streams,
)

CASES = {
    "read_company_hits": (companies.read_company_hits, companies_sql.READ_COMPANY_HITS_SQL),
    "name_history": (companies.name_history, companies_sql.NAME_HISTORY_SQL),
    "secondary_name_history": (companies.secondary_name_history, companies_sql.SECONDARY_NAME_HISTORY_SQL),
    "business_address_history": (companies.business_address_history, companies_sql.BUSINESS_ADDRESS_HISTORY_SQL),
    "postal_address_history": (companies.postal_address_history, companies_sql.POSTAL_ADDRESS_HISTORY_SQL),
    "main_industry_history": (companies.main_industry_history, companies_sql.MAIN_INDUSTRY_HISTORY_SQL),
    "secondary_industry_1_history": (companies.secondary_industry_1_history, companies_sql.SECONDARY_INDUSTRY_1_HISTORY_SQL),
    "secondary_industry_2_history": (companies.secondary_industry_2_history, companies_sql.SECONDARY_INDUSTRY_2_HISTORY_SQL),
    "secondary_industry_3_history": (companies.secondary_industry_3_history, companies_sql.SECONDARY_INDUSTRY_3_HISTORY_SQL),
    "status_history": (companies.status_history, companies_sql.STATUS_HISTORY_SQL),
    "legal_form_history": (companies.legal_form_history, companies_sql.LEGAL_FORM_HISTORY_SQL),
    "annual_employment": (companies.annual_employment, companies_sql.ANNUAL_EMPLOYMENT_SQL),
    "quarterly_employment": (companies.quarterly_employment, companies_sql.QUARTERLY_EMPLOYMENT_SQL),
    "monthly_employment": (companies.monthly_employment, companies_sql.MONTHLY_EMPLOYMENT_SQL),
    "phone_history": (companies.phone_history, companies_sql.PHONE_HISTORY_SQL),
    "fax_history": (companies.fax_history, companies_sql.FAX_HISTORY_SQL),
    "email_history": (companies.email_history, companies_sql.EMAIL_HISTORY_SQL),
    "website_history": (companies.website_history, companies_sql.WEBSITE_HISTORY_SQL),
    "registration_number_history": (companies.registration_number_history, companies_sql.REGISTRATION_NUMBER_HISTORY_SQL),
    "lifecycle_periods": (companies.lifecycle_periods, companies_sql.LIFECYCLE_PERIODS_SQL),
    "company_attributes": (companies.company_attributes, companies_sql.COMPANY_ATTRIBUTES_SQL),
    "participant_relations": (companies.participant_relations, companies_sql.PARTICIPANT_RELATIONS_SQL),
    "companies_updated_in_year": (companies.companies_updated_in_year, companies_sql.COMPANIES_UPDATED_IN_2020_SQL),
    "english_values": (companies.english_values, companies_sql.ENGLISH_VALUES_SQL),
    "company_main": (companies.main_table, companies_sql.COMPANY_MAIN_SQL),
    "english_column_names": (companies.english_column_names, companies_sql.ENGLISH_COLUMN_NAMES_SQL),
    "company_pages_quarantine": (companies.company_pages_quarantine, companies_sql.COMPANY_PAGES_QUARANTINE_SQL),
    "extract_reconciliation": (companies.extract_reconciliation, companies_sql.EXTRACT_RECONCILIATION_SQL),
    "company_version_merge": (companies.company_version_merge, companies_sql.COMPANY_VERSION_MERGE_SQL),
    "filing_document_urls": (filings.filing_document_urls, filings_sql.FILING_DOCUMENT_URLS_SQL),
    "filings_flat": (filings.filings_flat, filings_sql.FILINGS_FLAT_SQL),
    "filings_extract": (extracts.filings_extract, filings_sql.FILINGS_FLAT_SQL),
    "company_raw_export": (extracts.company_raw_export, companies_sql.COMPANY_RAW_EXPORT_SQL),
    "company_panel_extract": (extracts.company_panel_extract, companies_sql.COMPANY_PANEL_EXTRACT_SQL),
    "document_format_mix": (filings.document_format_mix, filings_sql.DOCUMENT_FORMAT_MIX_SQL),
    "filings_in_year": (filings.filings_in_year, filings_sql.FILINGS_IN_2020_SQL),
    "filing_hits_quarantine": (filings.filing_hits_quarantine, filings_sql.FILING_HITS_QUARANTINE_SQL),
    "filing_delay_stats": (filings.filing_delay_stats, filings_sql.FILING_DELAY_STATS_SQL),
    "repeated_filings_per_period": (filings.repeated_filings_per_period, filings_sql.REPEATED_FILINGS_PER_PERIOD_SQL),
    "filing_versions_current": (filings.filing_versions_current, filings_sql.FILING_VERSIONS_CURRENT_SQL),
    "report_worklist": (accounts.report_worklist, filings_sql.REPORT_WORKLIST_SQL),
    "document_bodies": (accounts.document_bodies, filings_sql.DOCUMENT_BODIES_SQL),
    "filing_stream_flat": (streams.filing_stream_flat, filings_sql.FILING_STREAM_FLAT_SQL),
    "filing_stream_daily_counts": (streams.filing_stream_daily_counts, filings_sql.FILING_STREAM_DAILY_COUNTS_SQL),
    "company_stream_upsert": (streams.company_stream_upsert, companies_sql.COMPANY_VERSION_MERGE_SQL),
    "status_at_year_end": (register.status_at_year_end, register_sql.STATUS_AT_YEAR_END_SQL),
    "name_as_of_date": (register.name_as_of_date, register_sql.NAME_AS_OF_DATE_SQL),
    "status_transitions_by_year": (register.status_transitions_by_year, register_sql.STATUS_TRANSITIONS_BY_YEAR_SQL),
    "firm_entry_exit_by_year": (register.firm_entry_exit_by_year, register_sql.FIRM_ENTRY_EXIT_BY_YEAR_SQL),
    "employment_band_consistency": (register.employment_band_consistency, register_sql.EMPLOYMENT_BAND_CONSISTENCY_SQL),
    "participant_board_counts": (register.participant_board_counts, register_sql.PARTICIPANT_BOARD_COUNTS_SQL),
    "board_interlocks": (register.board_interlocks, register_sql.BOARD_INTERLOCKS_SQL),
    "active_companies_by_municipality": (register.active_companies_by_municipality,
                                         register_sql.ACTIVE_COMPANIES_BY_MUNICIPALITY_SQL),
    "address_relocation_flows": (register.address_relocation_flows, register_sql.ADDRESS_RELOCATION_FLOWS_SQL),
    "bankruptcy_entries_by_industry": (register.bankruptcy_entries_by_industry,
                                       register_sql.BANKRUPTCY_ENTRIES_BY_INDUSTRY_SQL),
    "employment_by_industry_year": (register.employment_by_industry_year, register_sql.EMPLOYMENT_BY_INDUSTRY_YEAR_SQL),
    "missing_annual_reports": (register.missing_annual_reports, register_sql.MISSING_ANNUAL_REPORTS_SQL),
    "ultimate_owners": (graphs.ultimate_owners, register_sql.ULTIMATE_OWNERS_SQL),
    "ownership_components": (graphs.ownership_components, register_sql.OWNERSHIP_COMPONENTS_SQL),
    "history_period_anomalies": (register.history_period_anomalies, register_sql.HISTORY_PERIOD_ANOMALIES_SQL),
}


def _norm(row):
    return tuple(
        round(v, 6) if isinstance(v, float) and not math.isnan(v) else bytes(v) if isinstance(v, bytearray) else v
        for v in row
    )


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in ("company_pages", "filing_hits", "xbrl_documents"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{table}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(name, spark, duck, data_dir):
    job, sql = CASES[name]
    got = job(spark, f"{data_dir}/sf0.01")
    expected = duck.sql(sql)
    assert got.columns == list(expected.columns)
    assert sorted(map(_norm, got.collect()), key=repr) == sorted(map(_norm, expected.fetchall()), key=repr)
