"""Reference SQL for the feature pipeline, runnable in DuckDB (and Spark SQL) over views named
like the raw tables. Tests compare the DataFrame jobs with these statements."""

_SEASON_YEAR = ("CASE WHEN regexp_full_match(split_part({c}, '-', 1), '[0-9]+') "
                "THEN TRY_CAST(split_part({c}, '-', 1) AS INTEGER) END")

_HAVERSINE = """2 * 6371 * atan2(sqrt(CASE WHEN {a} > 1 THEN 1 ELSE {a} END),
                   sqrt(1 - CASE WHEN {a} > 1 THEN 1 ELSE {a} END))"""
_HAV_A = ("(pow(sin(radians({lat} - 37.7749) / 2), 2) + cos(radians(37.7749)) * cos(radians({lat}))"
          " * pow(sin(radians({lon} + 122.4194) / 2), 2))")


def haversine_sql(lat: str, lon: str) -> str:
    a = _HAV_A.format(lat=lat, lon=lon)
    return _HAVERSINE.format(a=a)


def season_year_sql(col: str) -> str:
    return _SEASON_YEAR.format(c=col)


_SUBS_COUNTS = ",\n    ".join(
    f"count(CASE WHEN split_part(season, '-', 1) = '{y}' AND subscription_tier IS NOT NULL THEN 1 END)"
    f" AS subs_{y}" for y in range(2009, 2014))

PROFILE_CTES = f"""
acc AS (SELECT *, split_part(billing_zip_code, '-', 1) AS zip FROM accounts),
geo AS (
  SELECT acc.*, z.lat, z.lon, z.tax_returns_filed, z.estimated_population, z.total_wages
  FROM acc LEFT JOIN zipcodes z ON acc.zip = z.zipcode),
geo_med AS (
  SELECT median(lat) AS m_lat, median(lon) AS m_lon, median(tax_returns_filed) AS m_trf,
         median(estimated_population) AS m_ep, median(total_wages) AS m_tw FROM geo),
fd_mode AS (
  SELECT first_donated AS m_fd FROM accounts WHERE first_donated IS NOT NULL
  GROUP BY first_donated ORDER BY count(*) DESC, first_donated LIMIT 1),
subs AS (
  SELECT account_id,
    {_SUBS_COUNTS}
  FROM subscriptions WHERE season IS NOT NULL GROUP BY account_id),
profile AS (
  SELECT g.account_id, g.zip, coalesce(g.billing_city, 'Unknown') AS billing_city,
    coalesce(g.amount_donated_lifetime, 0) AS amount_donated_lifetime,
    coalesce(g.first_donated, (SELECT m_fd FROM fd_mode)) AS first_donated,
    coalesce(g.lat, m.m_lat) AS lat, coalesce(g.lon, m.m_lon) AS lon,
    coalesce(g.tax_returns_filed, m.m_trf) AS tax_returns_filed,
    coalesce(g.estimated_population, m.m_ep) AS estimated_population,
    coalesce(g.total_wages, m.m_tw) AS total_wages,
    s.subs_2009, s.subs_2010, s.subs_2011, s.subs_2012, s.subs_2013,
    coalesce(g.amount_donated_2013, 0) AS amount_donated_2013,
    coalesce(g.no_donations_lifetime, 0) AS no_donations_lifetime
  FROM geo g CROSS JOIN geo_med m LEFT JOIN subs s ON g.account_id = s.account_id)"""

HISTORY_CTES = f"""
lines AS (SELECT *, {season_year_sql('season')} AS season_year FROM tickets),
conc AS (
  SELECT listing_no, concert_name, location AS c_location, set_no AS c_set_no,
         {season_year_sql('season')} AS c_year
  FROM concerts),
joined AS (
  SELECT l.line_no, c.listing_no, l.account_id, l.season_year, l.price_level, l.no_seats,
         CAST(l.set_no AS DOUBLE) AS set_no, l.marketing_source, l.location, l.multiple_tickets,
         c.concert_name
  FROM lines l LEFT JOIN conc c
    ON l.season_year IS NOT DISTINCT FROM c.c_year AND l.location IS NOT DISTINCT FROM c.c_location
   AND l.set_no IS NOT DISTINCT FROM c.c_set_no
  WHERE l.season_year IS NOT NULL),
tmed AS (SELECT median(price_level) AS m_price, median(no_seats) AS m_seats, median(set_no) AS m_set
         FROM joined),
history AS (
  SELECT line_no, listing_no, account_id, season_year,
    coalesce(price_level, m_price) AS price_level, coalesce(no_seats, m_seats) AS no_seats,
    coalesce(set_no, m_set) AS set_no,
    coalesce(marketing_source, 'unknown') AS marketing_source, coalesce(location, 'unknown') AS location,
    coalesce(multiple_tickets, 'unknown') AS multiple_tickets,
    coalesce(concert_name, 'unknown') AS concert_name
  FROM joined CROSS JOIN tmed),
last_ticket AS (
  SELECT account_id, line_no, price_level, no_seats, marketing_source, location, multiple_tickets,
         concert_name
  FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY line_no DESC, listing_no DESC) AS rn
        FROM history) ranked
  WHERE rn = 1)"""

FEATURE_CTES = f"""WITH {PROFILE_CTES},
{HISTORY_CTES},
base AS (
  SELECT p.*, t.price_level, t.no_seats,
    coalesce(t.marketing_source, 'Unknown') AS marketing_source,
    coalesce(t.location, 'Unknown') AS location,
    coalesce(t.multiple_tickets, 'Unknown') AS multiple_tickets,
    coalesce(t.concert_name, 'Unknown') AS concert_name
  FROM profile p LEFT JOIN last_ticket t ON p.account_id = t.account_id),
src_enc AS (SELECT marketing_source, avg(subs_2013) AS marketing_source_encoded FROM base
            GROUP BY marketing_source),
loc_enc AS (SELECT location, count(*) / (SELECT count(*) FROM base) AS location_encoded FROM base
            GROUP BY location),
features AS (
  SELECT b.*,
    CASE WHEN b.amount_donated_lifetime > 0 THEN 1 ELSE 0 END AS donated,
    {haversine_sql('b.lat', 'b.lon')} AS distance_from_orchestra,
    (b.subs_2009 + b.subs_2010 + b.subs_2011 + b.subs_2012 + b.subs_2013) / 5 AS avg_subscription_tier,
    (CASE WHEN b.subs_2009 > 0 THEN 1 ELSE 0 END + CASE WHEN b.subs_2010 > 0 THEN 1 ELSE 0 END
     + CASE WHEN b.subs_2011 > 0 THEN 1 ELSE 0 END + CASE WHEN b.subs_2012 > 0 THEN 1 ELSE 0 END
     + CASE WHEN b.subs_2013 > 0 THEN 1 ELSE 0 END) AS sum_binary,
    s.marketing_source_encoded, l.location_encoded
  FROM base b LEFT JOIN src_enc s ON b.marketing_source = s.marketing_source
  LEFT JOIN loc_enc l ON b.location = l.location)
"""

FEATURE_COLUMNS_SQL = """account_id, zip, billing_city, amount_donated_lifetime, first_donated, lat, lon,
  tax_returns_filed, estimated_population, total_wages, subs_2009, subs_2010, subs_2011, subs_2012,
  subs_2013, amount_donated_2013, no_donations_lifetime, price_level, no_seats, marketing_source,
  location, multiple_tickets, concert_name, donated, distance_from_orchestra, avg_subscription_tier,
  sum_binary, marketing_source_encoded, location_encoded"""

ACCOUNT_PROFILE_SQL = f"""WITH {PROFILE_CTES}
SELECT account_id, zip, billing_city, amount_donated_lifetime, first_donated, lat, lon,
  tax_returns_filed, estimated_population, total_wages, subs_2009, subs_2010, subs_2011, subs_2012,
  subs_2013
FROM profile"""

TICKET_HISTORY_SQL = f"""WITH {HISTORY_CTES}
SELECT line_no, listing_no, account_id, season_year, price_level, no_seats, set_no, marketing_source,
  location, multiple_tickets, concert_name
FROM history"""

LAST_TICKET_PER_ACCOUNT_SQL = f"""WITH {HISTORY_CTES}
SELECT * FROM last_ticket"""

ENGINEERED_FEATURES_SQL = FEATURE_CTES + """
SELECT account_id, donated, distance_from_orchestra, avg_subscription_tier, sum_binary,
  marketing_source_encoded, location_encoded
FROM features"""

ACCOUNT_FEATURE_TABLE_SQL = FEATURE_CTES + f"""
SELECT {FEATURE_COLUMNS_SQL} FROM features"""
