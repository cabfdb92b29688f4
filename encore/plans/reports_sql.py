"""Reference SQL for the business reports and single-step jobs (DuckDB dialect)."""

from encore.plans.features_sql import (HISTORY_CTES, PROFILE_CTES, haversine_sql, season_year_sql)

SEASON_RETENTION_SQL = f"""
WITH y AS (SELECT DISTINCT account_id, {season_year_sql('season')} AS season_year FROM subscriptions),
y2 AS (SELECT * FROM y WHERE season_year IS NOT NULL)
SELECT a.season_year, count(*) AS subscribers, count(b.account_id) AS renewed,
       count(b.account_id) / count(*) AS rate
FROM y2 a LEFT JOIN y2 b ON a.account_id = b.account_id AND b.season_year = a.season_year + 1
WHERE a.season_year < (SELECT max(season_year) FROM y2)
GROUP BY a.season_year"""

SUBSCRIBERS_BY_SEASON_VENUE_SQL = f"""
WITH s AS (SELECT *, {season_year_sql('season')} AS season_year FROM subscriptions)
SELECT season_year, location, count(DISTINCT account_id) AS accounts, count(*) AS subscriptions,
       sum(no_seats) AS seats
FROM s WHERE season_year IS NOT NULL GROUP BY season_year, location"""

DONATIONS_BY_STATE_SQL = """
SELECT z.state, count(*) AS accounts,
       count(*) FILTER (WHERE a.amount_donated_lifetime > 0) AS donors,
       coalesce(sum(a.amount_donated_lifetime), 0) AS total_lifetime,
       CASE WHEN count(*) FILTER (WHERE a.amount_donated_lifetime > 0) > 0
            THEN coalesce(sum(a.amount_donated_lifetime), 0)
                 / count(*) FILTER (WHERE a.amount_donated_lifetime > 0) END AS mean_lifetime
FROM accounts a LEFT JOIN zipcodes z ON split_part(a.billing_zip_code, '-', 1) = z.zipcode
GROUP BY z.state"""

_MATCHES = f"""
l AS (SELECT *, {season_year_sql('season')} AS season_year FROM tickets),
c AS (SELECT listing_no, {season_year_sql('season')} AS c_year, location AS c_location, set_no AS c_set_no
      FROM concerts),
m AS (SELECT c.listing_no, l.account_id, l.no_seats FROM l JOIN c
        ON l.season_year IS NOT DISTINCT FROM c.c_year AND l.location IS NOT DISTINCT FROM c.c_location
       AND l.set_no IS NOT DISTINCT FROM c.c_set_no
      WHERE l.season_year IS NOT NULL)"""

TICKET_SALES_BY_CONCERT_SQL = f"""
WITH {_MATCHES},
agg AS (SELECT listing_no, count(*) AS lines, sum(no_seats) AS seats, count(DISTINCT account_id) AS buyers
        FROM m GROUP BY listing_no)
SELECT k.listing_no, k.season, k.location, k.set_no, k.concert_name, coalesce(agg.lines, 0) AS lines,
       agg.seats, coalesce(agg.buyers, 0) AS buyers
FROM concerts k LEFT JOIN agg ON k.listing_no = agg.listing_no"""

MARKETING_SOURCE_PERFORMANCE_SQL = """
WITH b AS (SELECT DISTINCT lower(trim(marketing_source)) AS source, account_id FROM tickets)
SELECT b.source, count(*) AS buyers, count(t.label) AS labelled,
       count(*) FILTER (WHERE t.label = 1) AS positives,
       CASE WHEN count(t.label) > 0 THEN count(*) FILTER (WHERE t.label = 1) / count(t.label) END AS rate
FROM b LEFT JOIN train_accounts t ON b.account_id = t.account_id
GROUP BY b.source"""

LABEL_RATE_BY_RECENT_SEASONS_SQL = f"""
WITH f AS (SELECT account_id, count(DISTINCT {season_year_sql('season')}) AS sb FROM subscriptions
           WHERE {season_year_sql('season')} BETWEEN 2009 AND 2013 AND subscription_tier IS NOT NULL
           GROUP BY account_id),
r AS (SELECT t.label, CAST(coalesce(f.sb, 0) AS INTEGER) AS sum_binary
      FROM train_accounts t JOIN accounts a ON t.account_id = a.account_id
      LEFT JOIN f ON t.account_id = f.account_id)
SELECT sum_binary, count(*) AS accounts, count(*) FILTER (WHERE label = 1) AS positives,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM r GROUP BY sum_binary"""

BUYER_SUBSCRIBER_OVERLAP_SQL = f"""
WITH b AS (SELECT DISTINCT account_id, {season_year_sql('season')} AS y FROM tickets),
s AS (SELECT DISTINCT account_id, {season_year_sql('season')} AS y FROM subscriptions),
j AS (SELECT coalesce(b.y, s.y) AS season_year, b.account_id AS ba, s.account_id AS sa
      FROM (SELECT * FROM b WHERE y IS NOT NULL) b
      FULL OUTER JOIN (SELECT * FROM s WHERE y IS NOT NULL) s ON b.account_id = s.account_id AND b.y = s.y)
SELECT season_year, count(*) FILTER (WHERE sa IS NULL) AS tickets_only,
       count(*) FILTER (WHERE ba IS NULL) AS subscriptions_only,
       count(*) FILTER (WHERE ba IS NOT NULL AND sa IS NOT NULL) AS both
FROM j GROUP BY season_year"""

DISTANCE_BAND_SUBSCRIPTION_RATE_SQL = f"""
WITH d AS (
  SELECT a.account_id, {haversine_sql('z.lat', 'z.lon')} AS distance_km
  FROM accounts a LEFT JOIN zipcodes z ON split_part(a.billing_zip_code, '-', 1) = z.zipcode),
s AS (SELECT DISTINCT account_id FROM subscriptions
      WHERE {season_year_sql('season')} = 2013 AND subscription_tier IS NOT NULL)
SELECT CAST(floor(distance_km / 10) * 10 AS DOUBLE) AS band_km, count(*) AS accounts,
       count(s.account_id) AS subscribed, count(s.account_id) / count(*) AS rate
FROM d LEFT JOIN s ON d.account_id = s.account_id
GROUP BY 1"""

POSTAL_CODE_NORMALIZE_SQL = """
SELECT a.account_id, split_part(a.billing_zip_code, '-', 1) AS zip,
       EXISTS (SELECT 1 FROM zipcodes z WHERE z.zipcode = split_part(a.billing_zip_code, '-', 1)) AS matched
FROM accounts a"""

SEASON_START_YEAR_SQL = f"""
SELECT line_no, season, {season_year_sql('season')} AS season_year FROM tickets
WHERE {season_year_sql('season')} IS NOT NULL"""

MULTIPLE_SUBS_RECODE_SQL = """
SELECT multiple_subs, CASE multiple_subs WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS flag, count(*) AS rows
FROM subscriptions GROUP BY multiple_subs"""

ORCHESTRA_DISTANCE_SQL = f"""
SELECT a.account_id, {haversine_sql('z.lat', 'z.lon')} AS distance_km
FROM accounts a LEFT JOIN zipcodes z ON split_part(a.billing_zip_code, '-', 1) = z.zipcode"""

SEASON_SUBSCRIPTION_COUNTS_SQL = """
SELECT account_id, split_part(season, '-', 1) AS season_key, count(subscription_tier) AS subscriptions,
       count(*) AS rows
FROM subscriptions WHERE season IS NOT NULL GROUP BY 1, 2"""

FIRST_DONATED_MODE_SQL = """
WITH c AS (SELECT first_donated, count(*) AS accounts FROM accounts WHERE first_donated IS NOT NULL
           GROUP BY 1 ORDER BY accounts DESC, first_donated LIMIT 1)
SELECT c.first_donated, c.accounts FROM (SELECT 1) one LEFT JOIN c ON true"""

GEO_MEDIANS_SQL = f"""
WITH {PROFILE_CTES}
SELECT median(lat) AS lat, median(lon) AS lon, median(tax_returns_filed) AS tax_returns_filed,
       median(estimated_population) AS estimated_population, median(total_wages) AS total_wages
FROM geo"""

MARKETING_SOURCE_MEAN_ENCODING_SQL = f"""
WITH {PROFILE_CTES},
{HISTORY_CTES}
SELECT coalesce(t.marketing_source, 'Unknown') AS source, count(*) AS accounts,
       avg(p.subs_2013) AS mean_subs_2013
FROM profile p LEFT JOIN last_ticket t ON p.account_id = t.account_id
GROUP BY 1"""

TICKET_LOCATION_SHARES_SQL = f"""
WITH {HISTORY_CTES}
SELECT coalesce(t.location, 'Unknown') AS venue, count(*) AS accounts,
       count(*) / (SELECT count(*) FROM accounts) AS share
FROM accounts a LEFT JOIN last_ticket t ON a.account_id = t.account_id
GROUP BY 1"""

TICKET_CONCERT_MATCHES_SQL = f"""
WITH l AS (SELECT line_no, {season_year_sql('season')} AS season_year, location, set_no FROM tickets),
c AS (SELECT {season_year_sql('season')} AS c_year, location AS c_location, set_no AS c_set_no FROM concerts)
SELECT l.line_no, count(c.hit) AS matches
FROM l LEFT JOIN (SELECT *, 1 AS hit FROM c) c
  ON l.season_year IS NOT DISTINCT FROM c.c_year AND l.location IS NOT DISTINCT FROM c.c_location
 AND l.set_no IS NOT DISTINCT FROM c.c_set_no
WHERE l.season_year IS NOT NULL
GROUP BY l.line_no"""

LOAD_UPCOMING_CONCERTS_SQL = f"""
SELECT season, {season_year_sql('season')} AS season_year, concert_name, set_no, who, what
FROM upcoming_concerts"""
