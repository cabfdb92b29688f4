"""Each job matches its reference SQL run by DuckDB over the same Parquet tables."""

import pytest

from conftest import data_dir
from encore.plans import features as fp
from encore.plans import features_sql as fs
from encore.plans import quality as q
from encore.plans import quality_sql as qs
from encore.plans import reports as r
from encore.plans import reports_sql as rs
from encore.plans import seasons, seasons_sql
from encore.plans import steps as st
from frames import assert_same_rows, duck_connection, duck_rows

CASES = {
    "account_profile": (fp.account_profile, fs.ACCOUNT_PROFILE_SQL),
    "ticket_history": (fp.ticket_history, fs.TICKET_HISTORY_SQL),
    "last_ticket_per_account": (fp.last_ticket_per_account, fs.LAST_TICKET_PER_ACCOUNT_SQL),
    "engineered_features": (fp.engineered_features, fs.ENGINEERED_FEATURES_SQL),
    "account_feature_table": (fp.account_feature_table, fs.ACCOUNT_FEATURE_TABLE_SQL),
    "duplicate_ticket_lines": (q.duplicate_ticket_lines, qs.DUPLICATE_TICKET_LINES_SQL),
    "duplicate_subscription_rows": (q.duplicate_subscription_rows, qs.DUPLICATE_SUBSCRIPTION_ROWS_SQL),
    "unmatched_postal_codes": (q.unmatched_postal_codes, qs.UNMATCHED_POSTAL_CODES_SQL),
    "tickets_without_concert": (q.tickets_without_concert, qs.TICKETS_WITHOUT_CONCERT_SQL),
    "concert_key_collisions": (q.concert_key_collisions, qs.CONCERT_KEY_COLLISIONS_SQL),
    "orphan_account_references": (q.orphan_account_references, qs.ORPHAN_ACCOUNT_REFERENCES_SQL),
    "null_profile": (q.null_profile, qs.NULL_PROFILE_SQL),
    "top_ticket_accounts": (q.top_ticket_accounts, qs.TOP_TICKET_ACCOUNTS_SQL),
    "malformed_seasons": (q.malformed_seasons, qs.MALFORMED_SEASONS_SQL),
    "city_spelling_variants": (q.city_spelling_variants, qs.CITY_SPELLING_VARIANTS_SQL),
    "labelled_id_coverage": (q.labelled_id_coverage, qs.LABELLED_ID_COVERAGE_SQL),
    "validate_raw_inputs": (q.validate_raw_inputs, qs.VALIDATE_RAW_INPUTS_SQL),
    "season_retention": (r.season_retention, rs.SEASON_RETENTION_SQL),
    "subscribers_by_season_venue": (r.subscribers_by_season_venue, rs.SUBSCRIBERS_BY_SEASON_VENUE_SQL),
    "donations_by_state": (r.donations_by_state, rs.DONATIONS_BY_STATE_SQL),
    "ticket_sales_by_concert": (r.ticket_sales_by_concert, rs.TICKET_SALES_BY_CONCERT_SQL),
    "marketing_source_performance": (r.marketing_source_performance, rs.MARKETING_SOURCE_PERFORMANCE_SQL),
    "label_rate_by_recent_seasons": (r.label_rate_by_recent_seasons, rs.LABEL_RATE_BY_RECENT_SEASONS_SQL),
    "buyer_subscriber_overlap": (r.buyer_subscriber_overlap, rs.BUYER_SUBSCRIBER_OVERLAP_SQL),
    "distance_band_subscription_rate": (r.distance_band_subscription_rate,
                                        rs.DISTANCE_BAND_SUBSCRIPTION_RATE_SQL),
    "postal_code_normalize": (r.postal_code_normalize, rs.POSTAL_CODE_NORMALIZE_SQL),
    "season_start_year": (st.season_start_year, rs.SEASON_START_YEAR_SQL),
    "multiple_subs_recode": (st.multiple_subs_recode, rs.MULTIPLE_SUBS_RECODE_SQL),
    "orchestra_distance": (st.orchestra_distance, rs.ORCHESTRA_DISTANCE_SQL),
    "season_subscription_counts": (st.season_subscription_counts, rs.SEASON_SUBSCRIPTION_COUNTS_SQL),
    "first_donated_mode": (st.first_donated_mode, rs.FIRST_DONATED_MODE_SQL),
    "geo_medians": (st.geo_medians, rs.GEO_MEDIANS_SQL),
    "marketing_source_mean_encoding": (st.marketing_source_mean_encoding,
                                       rs.MARKETING_SOURCE_MEAN_ENCODING_SQL),
    "ticket_location_shares": (st.ticket_location_shares, rs.TICKET_LOCATION_SHARES_SQL),
    "ticket_concert_matches": (st.ticket_concert_matches, rs.TICKET_CONCERT_MATCHES_SQL),
    "account_season_panel": (seasons.account_season_panel, seasons_sql.ACCOUNT_SEASON_PANEL_SQL),
    "load_upcoming_concerts": (st.load_upcoming_concerts, rs.LOAD_UPCOMING_CONCERTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    base = data_dir(scale)
    fn, sql = CASES[name]
    cols, rows = duck_rows(duck_connection(base), sql)
    assert_same_rows(fn(spark, base), cols, rows)
