"""Reference SQL for the fitted pieces of the model (DuckDB dialect)."""

from encore.models.training import DEFAULT_SEED
from encore.plans.features_sql import FEATURE_CTES, HISTORY_CTES, PROFILE_CTES

_LABELLED_TEXT = f"""WITH {PROFILE_CTES},
{HISTORY_CTES},
lab AS (
  SELECT p.billing_city, coalesce(t.marketing_source, 'Unknown') AS marketing_source, p.account_id
  FROM profile p LEFT JOIN last_ticket t ON p.account_id = t.account_id
  JOIN train_accounts l ON p.account_id = l.account_id),
vals AS (
  SELECT 'billing_city' AS column_name, coalesce(billing_city, 'nan') AS value FROM lab
  UNION ALL SELECT 'marketing_source', coalesce(marketing_source, 'nan') FROM lab),
vocab AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code, rows
  FROM (SELECT column_name, value, count(*) AS rows FROM vals GROUP BY 1, 2) g)"""

LABEL_CODES_SQL = _LABELLED_TEXT + """
SELECT column_name, value, code, rows FROM vocab"""

LABEL_CODES_APPLY_SQL = _LABELLED_TEXT + """,
test_rows AS (
  SELECT p.account_id AS id, coalesce(p.billing_city, 'nan') AS billing_city,
         coalesce(t.marketing_source, 'Unknown') AS marketing_source
  FROM profile p LEFT JOIN last_ticket t ON p.account_id = t.account_id
  WHERE p.account_id IN (SELECT id FROM test_accounts))
SELECT r.id, coalesce(b.code, -1) AS billing_city_code, coalesce(m.code, -1) AS marketing_source_code
FROM test_rows r
LEFT JOIN vocab b ON b.column_name = 'billing_city' AND b.value = r.billing_city
LEFT JOIN vocab m ON m.column_name = 'marketing_source' AND m.value = r.marketing_source"""

SCALING_STATS_SQL = FEATURE_CTES + """,
lab AS (SELECT f.* FROM features f JOIN train_accounts t ON f.account_id = t.account_id),
long AS (
  SELECT 'amount_donated_2013' AS feature, amount_donated_2013 AS v FROM lab
  UNION ALL SELECT 'amount_donated_lifetime', amount_donated_lifetime FROM lab
  UNION ALL SELECT 'no_donations_lifetime', no_donations_lifetime FROM lab
  UNION ALL SELECT 'distance_from_orchestra', distance_from_orchestra FROM lab)
SELECT feature, count(v) AS rows, avg(v) AS mean,
       CASE WHEN coalesce(stddev_pop(v), 0) = 0 THEN 1 ELSE stddev_pop(v) END AS scale
FROM long GROUP BY feature"""

_KNOWN = """known AS (SELECT t.account_id, t.label FROM train_accounts t JOIN accounts a ON t.account_id = a.account_id)"""

ENTITY_SPLIT_SQL = f"""
WITH {_KNOWN},
ids AS (SELECT DISTINCT account_id FROM known),
r AS (SELECT account_id, row_number() OVER (ORDER BY md5('{DEFAULT_SEED}:' || account_id), account_id) AS rn,
             count(*) OVER () AS n FROM ids)
SELECT account_id, CASE WHEN rn <= (n + 4) // 5 THEN 'holdout' ELSE 'train' END AS side FROM r"""

CLASS_WEIGHTS_SQL = f"""
WITH {_KNOWN},
c AS (SELECT label, count(*) AS rows FROM known GROUP BY label)
SELECT label, rows, (SELECT max(rows) FROM c) / rows AS weight FROM c"""

ROC_AUC_SQL = """
WITH r AS (SELECT t.label, coalesce(a.amount_donated_lifetime, 0) AS score
           FROM train_accounts t JOIN accounts a ON t.account_id = a.account_id),
g AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM r GROUP BY score),
c AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS below FROM g),
t AS (SELECT sum(pos) AS p, sum(neg) AS n, sum(pos * (below + neg / 2.0)) AS hits FROM c)
SELECT CAST(coalesce(p, 0) AS BIGINT) AS positives, CAST(coalesce(n, 0) AS BIGINT) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN hits / (p * n) END AS auc FROM t"""

LOG_LOSS_SQL = f"""
WITH {_KNOWN},
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos FROM known)
SELECT n AS rows, CASE WHEN n > 0 THEN pos / n END AS positive_rate,
       CASE WHEN pos > 0 AND pos < n THEN -(pos * ln(pos / n) + (n - pos) * ln(1 - pos / n)) / n END AS log_loss
FROM s"""
