"""Reference SQL for the data-quality jobs (DuckDB dialect, views named like the raw tables)."""

from encore.plans.features_sql import season_year_sql

_TICKET_COLS = ["line_no", "account_id", "price_level", "no_seats", "marketing_source", "season",
                "location", "set_no", "multiple_tickets"]
_SUB_COLS = ["account_id", "season", "package", "no_seats", "location", "section", "price_level",
             "subscription_tier", "multiple_subs"]

DUPLICATE_TICKET_LINES_SQL = f"""
SELECT min(line_no) AS first_line_no, count(*) AS lines
FROM tickets GROUP BY {', '.join(c for c in _TICKET_COLS if c != 'line_no')}
HAVING count(*) >= 2"""

DUPLICATE_SUBSCRIPTION_ROWS_SQL = f"""
SELECT {', '.join(_SUB_COLS)}, count(*) AS copies
FROM subscriptions GROUP BY {', '.join(_SUB_COLS)}
HAVING count(*) >= 2"""

UNMATCHED_POSTAL_CODES_SQL = """
SELECT split_part(billing_zip_code, '-', 1) AS zip, count(*) AS accounts
FROM accounts a
WHERE NOT EXISTS (SELECT 1 FROM zipcodes z WHERE z.zipcode = split_part(a.billing_zip_code, '-', 1))
GROUP BY 1"""

TICKETS_WITHOUT_CONCERT_SQL = f"""
WITH l AS (SELECT {season_year_sql('season')} AS season_year, location, set_no, no_seats FROM tickets),
c AS (SELECT {season_year_sql('season')} AS c_year, location AS c_location, set_no AS c_set_no FROM concerts)
SELECT season_year, location, set_no, count(*) AS lines, sum(no_seats) AS seats
FROM l
WHERE season_year IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM c WHERE c.c_year IS NOT DISTINCT FROM l.season_year
    AND c.c_location IS NOT DISTINCT FROM l.location AND c.c_set_no IS NOT DISTINCT FROM l.set_no)
GROUP BY season_year, location, set_no"""

CONCERT_KEY_COLLISIONS_SQL = """
SELECT season, location, set_no, count(*) AS listings, count(DISTINCT concert_name) AS names
FROM concerts GROUP BY season, location, set_no HAVING count(*) >= 2"""

_ORPHAN = """
SELECT '{t}' AS table_name, count(*) AS orphan_rows, count(DISTINCT {k}) AS orphan_ids
FROM {t} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)"""

ORPHAN_ACCOUNT_REFERENCES_SQL = "\nUNION ALL".join(
    _ORPHAN.format(t=t, k=k) for t, k in (("subscriptions", "account_id"), ("tickets", "account_id"),
                                          ("train_accounts", "account_id"), ("test_accounts", "id")))

_NULL_TABLES = {
    "accounts": ["account_id", "shipping_zip_code", "billing_zip_code", "shipping_city", "billing_city",
                 "relationship", "amount_donated_2013", "amount_donated_lifetime",
                 "no_donations_lifetime", "first_donated"],
    "zipcodes": ["zipcode", "zip_code_type", "city", "state", "location_type", "lat", "lon",
                 "zip_location", "decommissioned", "tax_returns_filed", "estimated_population",
                 "total_wages"],
    "subscriptions": _SUB_COLS,
    "tickets": _TICKET_COLS,
    "concerts": ["listing_no", "season", "location", "set_no", "concert_name", "who", "what"],
    "upcoming_concerts": ["season", "concert_name", "set_no", "who", "what"],
    "train_accounts": ["account_id", "label"],
    "test_accounts": ["id"],
}

NULL_PROFILE_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(*) - count({c}) AS nulls, (count(*) - count({c})) / count(*) AS null_rate FROM {t}"""
    for t, cols in _NULL_TABLES.items() for c in cols)

TOP_TICKET_ACCOUNTS_SQL = """
WITH c AS (SELECT account_id, count(*) AS lines FROM tickets GROUP BY account_id)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, account_id) AS INTEGER) AS rank, account_id, lines,
       lines / (SELECT count(*) FROM tickets) AS share
FROM c ORDER BY lines DESC, account_id LIMIT 20"""

_WELL_FORMED = ("coalesce(regexp_full_match(season, '[0-9]{4}-[0-9]{4}') AND "
                "TRY_CAST(substr(season, 6, 4) AS INTEGER) = TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1, false)")

MALFORMED_SEASONS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, season, count(*) AS rows FROM {t} WHERE NOT {_WELL_FORMED} GROUP BY season"""
    for t in ("subscriptions", "tickets", "concerts"))

CITY_SPELLING_VARIANTS_SQL = """
WITH s AS (SELECT billing_city, count(*) AS cnt FROM accounts WHERE billing_city IS NOT NULL GROUP BY 1)
SELECT lower(trim(nfc_normalize(billing_city))) AS city_key, count(*) AS spellings, sum(cnt) AS accounts
FROM s GROUP BY 1 HAVING count(*) >= 2"""

LABELLED_ID_COVERAGE_SQL = """
WITH tr AS (SELECT account_id AS ref_id, count(*) AS cnt FROM train_accounts GROUP BY 1),
te AS (SELECT id AS ref_id, count(*) AS cnt FROM test_accounts GROUP BY 1),
both_ids AS (SELECT count(*) AS n FROM tr WHERE ref_id IN (SELECT ref_id FROM te))
SELECT 'train_accounts' AS table_name, sum(cnt) AS rows, count(*) AS distinct_ids,
       count(*) FILTER (WHERE ref_id IN (SELECT account_id FROM accounts)) AS known_ids,
       count(*) FILTER (WHERE ref_id NOT IN (SELECT account_id FROM accounts)) AS unknown_ids,
       (SELECT n FROM both_ids) AS in_both
FROM tr
UNION ALL
SELECT 'test_accounts', sum(cnt), count(*),
       count(*) FILTER (WHERE ref_id IN (SELECT account_id FROM accounts)),
       count(*) FILTER (WHERE ref_id NOT IN (SELECT account_id FROM accounts)),
       (SELECT n FROM both_ids)
FROM te"""

_OUTCOME = {
    "accounts": "CASE WHEN account_id IS NULL THEN 'null_key' ELSE 'kept' END",
    "zipcodes": "'kept'",
    "subscriptions": f"CASE WHEN account_id IS NULL THEN 'null_key' WHEN {season_year_sql('season')} IS NULL "
                     "THEN 'bad_season' ELSE 'kept' END",
    "tickets": f"CASE WHEN account_id IS NULL THEN 'null_key' WHEN {season_year_sql('season')} IS NULL "
               "THEN 'bad_season' ELSE 'kept' END",
    "concerts": "'kept'",
    "train_accounts": "CASE WHEN account_id IS NULL THEN 'null_key' ELSE 'kept' END",
    "test_accounts": "CASE WHEN id IS NULL THEN 'null_key' ELSE 'kept' END",
}

VALIDATE_RAW_INPUTS_SQL = "\nUNION ALL".join(
    f"""
SELECT '{t}' AS table_name, {o} AS outcome, count(*) AS rows FROM {t} GROUP BY 2"""
    for t, o in _OUTCOME.items())
