"""Reference SQL of the season panel."""

ACCOUNT_SEASON_PANEL_SQL = """
WITH subs AS (
  SELECT account_id, CAST(split_part(season, '-', 1) AS INT) AS y, subscription_tier
  FROM subscriptions WHERE regexp_full_match(split_part(season, '-', 1), '[0-9]+')
), lines AS (
  SELECT account_id, CAST(split_part(season, '-', 1) AS INT) AS y
  FROM tickets WHERE regexp_full_match(split_part(season, '-', 1), '[0-9]+')
), seasons AS (
  SELECT DISTINCT y AS season_year FROM subs UNION SELECT max(y) + 1 FROM subs
), s AS (
  SELECT season_year, account_id, count(*) FILTER (subscription_tier IS NOT NULL AND y = season_year - 1) AS subs_1,
    count(*) FILTER (subscription_tier IS NOT NULL AND y = season_year - 2) AS subs_2,
    count(*) FILTER (subscription_tier IS NOT NULL AND y = season_year - 3) AS subs_3,
    count(*) FILTER (subscription_tier IS NOT NULL AND y = season_year - 4) AS subs_4,
    count(*) FILTER (subscription_tier IS NOT NULL AND y = season_year - 5) AS subs_5,
    count(DISTINCT y) AS seasons_subscribed, season_year - max(y) AS years_since_sub
  FROM seasons JOIN subs ON y < season_year GROUP BY season_year, account_id
), t AS (
  SELECT season_year, account_id, count(*) AS ticket_lines, season_year - max(y) AS years_since_ticket
  FROM seasons JOIN lines ON y < season_year GROUP BY season_year, account_id
)
SELECT season_year, account_id, coalesce(subs_1, 0) AS subs_1, coalesce(subs_2, 0) AS subs_2, coalesce(subs_3, 0) AS subs_3,
  coalesce(subs_4, 0) AS subs_4, coalesce(subs_5, 0) AS subs_5, coalesce(seasons_subscribed, 0) AS seasons_subscribed, years_since_sub,
  coalesce(ticket_lines, 0) AS ticket_lines, years_since_ticket,
  CASE WHEN season_year = (SELECT max(season_year) FROM seasons) THEN NULL
       WHEN EXISTS (SELECT 1 FROM subs WHERE subs.account_id = p.account_id AND subs.y = p.season_year) THEN 1 ELSE 0 END AS subscribed
FROM (SELECT * FROM s FULL JOIN t USING (season_year, account_id)) AS p
"""
