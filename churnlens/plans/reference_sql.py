"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each statement reads the input tables as views named after them. Rounding uses the same
exact-binary, half-away-from-zero recipe as the library, written out in SQL.
"""


def _r1(x: str) -> str:
    """One-decimal rounding of the exact binary value of ``x``, halves away from zero."""
    a = f"abs(CAST({x} AS DOUBLE))"
    b = f"({a} * 2.0)"
    t = f"({b} * 5.0)"
    f = f"floor({t})"
    g = f"({b} * 9.0)"
    hi = f"(({g} - ({g} - {b})) * 5.0)"
    lo = f"(({b} - ({g} - ({g} - {b}))) * 5.0)"
    up = f"(({t} - {f}) > 0.5 OR (({t} - {f}) = 0.5 AND ({hi} - ({f} + 0.5)) >= -{lo}))"
    return f"(sign(CAST({x} AS DOUBLE)) * ({f} + CASE WHEN {up} THEN 1.0 ELSE 0.0 END) / 10.0 + 0.0)"


_USAGE_DISTINCT = """
    SELECT customer_id, log_month, max(login_count) AS login_count,
           max(CASE WHEN isnan(feature_engagement_score) THEN NULL ELSE feature_engagement_score END)
             AS feature_engagement_score
    FROM fact_usage_logs GROUP BY customer_id, log_month
"""

_MONTHLY = f"""
    SELECT customer_id, log_month, login_count,
           lag(login_count) OVER (PARTITION BY customer_id ORDER BY log_month) AS prev_logins
    FROM ({_USAGE_DISTINCT}) u
"""

_MOMENTUM = _r1(
    "CASE WHEN prev_logins <> 0 THEN (CAST(login_count AS DOUBLE) - CAST(prev_logins AS DOUBLE))"
    " / CAST(prev_logins AS DOUBLE) * 100.0 END"
)

USAGE_SUMMARY = f"""
SELECT customer_id,
       CAST(sum(login_count) AS DOUBLE) / CAST(nullif(count(login_count), 0) AS DOUBLE) AS avg_logins,
       CAST(sum(CAST(round(feature_engagement_score * 100.0) AS BIGINT)) AS DOUBLE)
         / (CAST(nullif(count(feature_engagement_score), 0) AS DOUBLE) * 100.0) AS avg_engagement,
       count(*) AS months
FROM ({_USAGE_DISTINCT}) u
GROUP BY customer_id
"""

MONTHLY_LOGIN_MOMENTUM = f"""
SELECT customer_id, log_month, login_count, prev_logins, {_MOMENTUM} AS login_momentum
FROM ({_MONTHLY}) m
"""

LATEST_LOGIN_MOMENTUM = f"""
SELECT customer_id, log_month, login_momentum FROM (
  SELECT customer_id, log_month, {_MOMENTUM} AS login_momentum,
         row_number() OVER (PARTITION BY customer_id ORDER BY log_month DESC) AS rn
  FROM ({_MONTHLY}) m
) WHERE rn = 1
"""

MRR_CLASS = """
SELECT customer_id, mrr,
       CASE WHEN mrr >= 5000 THEN 'High MRR' WHEN mrr >= 1500 THEN 'Medium MRR' ELSE 'Low MRR' END AS mrr_class
FROM dim_customers
"""

TICKET_DEDUP = """
SELECT customer_id, ticket_id, ticket_category, ticket_text, priority, created_at, received_at FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id, ticket_text ORDER BY received_at, ticket_id) AS rn
  FROM fact_support_tickets
) WHERE rn = 1
"""

TICKET_CATEGORY = """
SELECT DISTINCT ticket_id, ticket_category AS filed_category,
       CASE WHEN contains(coalesce(ticket_text, ''), 'API')
              OR contains(lower(coalesce(ticket_text, '')), 'integration')
            THEN 'Technical' ELSE 'Account' END AS derived_category
FROM fact_support_tickets
"""

_SNAPSHOTS = "SELECT DISTINCT * FROM profile_snapshots"

SNAPSHOT_RISK_MATRIX = f"""
SELECT customer_id, as_of, churn_probability, mrr_class,
       CASE WHEN subscription_status = 'Churned' THEN NULL
            WHEN churn_probability >= 75 AND mrr_class IN ('High MRR', 'Medium MRR') THEN 'High Risk'
            WHEN churn_probability >= 75 AND mrr_class = 'Low MRR' THEN 'Medium Risk'
            WHEN churn_probability >= 50 AND mrr_class IN ('High MRR', 'Medium MRR') THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_category
FROM (
  SELECT *, CASE WHEN mrr >= 5000 THEN 'High MRR' WHEN mrr >= 1500 THEN 'Medium MRR' ELSE 'Low MRR' END AS mrr_class
  FROM ({_SNAPSHOTS}) s
) x
"""

SNAPSHOT_ALERTS = f"""
SELECT customer_id, as_of, company_name AS company, mrr,
       CAST(trunc(100.0 - churn_probability) AS BIGINT) AS score, login_momentum AS momentum
FROM ({_SNAPSHOTS}) s
WHERE churn_probability > 60 AND 100.0 - churn_probability < 40 AND mrr > 500
"""

LATEST_PROFILE_UPSERT = f"""
SELECT customer_id, as_of, arrived_at, company_name, mrr, subscription_status, churn_probability, login_momentum
FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC) AS rn FROM ({_SNAPSHOTS}) s
) WHERE rn = 1
"""

SUBSCRIPTION_CONFLICTS = """
SELECT c.customer_id,
       coalesce(s.n, 0) AS subscription_rows,
       coalesce(s.churned, 0) AS churned_rows,
       coalesce(s.active, 0) AS active_rows
FROM dim_customers c
LEFT JOIN (
  SELECT customer_id, count(*) AS n,
         count(*) FILTER (WHERE status = 'Churned') AS churned,
         count(*) FILTER (WHERE status = 'Active') AS active
  FROM (SELECT DISTINCT * FROM fact_subscriptions) d GROUP BY customer_id
) s ON s.customer_id = c.customer_id
WHERE coalesce(s.n, 0) <> 1
"""

REFERENTIAL_CHECK = """
SELECT 'fact_subscriptions' AS table_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_refs,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers))
         AS unknown_refs
FROM fact_subscriptions
UNION ALL
SELECT 'fact_usage_logs', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers))
FROM fact_usage_logs
UNION ALL
SELECT 'fact_support_tickets', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers))
FROM fact_support_tickets
UNION ALL
SELECT 'profile_snapshots', count(*), count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customers))
FROM profile_snapshots
UNION ALL
SELECT 'ticket_label_reviews', count(*), count(*) FILTER (WHERE ticket_id IS NULL),
       count(*) FILTER (WHERE ticket_id IS NOT NULL AND ticket_id NOT IN
         (SELECT ticket_id FROM fact_support_tickets WHERE ticket_id IS NOT NULL))
FROM ticket_label_reviews
"""

LEXICON_OVERRIDE = """
WITH presets(preset, token, valence) AS (VALUES
  ('v1', 'increased', -2.0), ('v1', 'limit', 0.0), ('v1', 'pricing', -1.5),
  ('v2', 'pricing', -2.0), ('v2', 'costing', -2.0), ('v2', 'increased', -1.5), ('v2', 'revenue', -1.0),
  ('v2', 'sluggish', -2.5), ('v2', 'broken', -3.0), ('v2', 'unusable', -3.5), ('v2', 'questioning', -1.5),
  ('v2', 'failed', -2.5), ('v2', 'limit', 0.0), ('v2', 'calls', 0.0)),
names(preset) AS (VALUES ('v1'), ('v2'))
SELECT n.preset, l.token,
       coalesce(CAST(p.valence AS DOUBLE), CASE WHEN isnan(l.valence) THEN NULL ELSE l.valence END) AS valence,
       CASE WHEN p.token IS NOT NULL THEN 'word' ELSE l.kind END AS kind
FROM names n CROSS JOIN sentiment_lexicon l
LEFT JOIN presets p ON p.preset = n.preset AND p.token = l.token
UNION ALL
SELECT p.preset, p.token, CAST(p.valence AS DOUBLE), 'word'
FROM presets p WHERE p.token NOT IN (SELECT token FROM sentiment_lexicon)
"""

USAGE_DECAY_BY_STATUS = f"""
SELECT s.status AS subscription_status, u.log_month, count(DISTINCT u.customer_id) AS customers,
       CAST(sum(u.login_count) AS DOUBLE) / CAST(nullif(count(u.login_count), 0) AS DOUBLE) AS avg_logins,
       CAST(sum(CAST(round(u.feature_engagement_score * 100.0) AS BIGINT)) AS DOUBLE)
         / (CAST(nullif(count(u.feature_engagement_score), 0) AS DOUBLE) * 100.0) AS avg_engagement
FROM ({_USAGE_DISTINCT}) u
LEFT JOIN (SELECT DISTINCT customer_id, status FROM fact_subscriptions) s ON s.customer_id = u.customer_id
GROUP BY s.status, u.log_month
"""

QUERIES: dict[str, str] = {
    "usage_summary": USAGE_SUMMARY,
    "monthly_login_momentum": MONTHLY_LOGIN_MOMENTUM,
    "latest_login_momentum": LATEST_LOGIN_MOMENTUM,
    "mrr_class": MRR_CLASS,
    "ticket_dedup": TICKET_DEDUP,
    "ticket_category": TICKET_CATEGORY,
    "snapshot_risk_matrix": SNAPSHOT_RISK_MATRIX,
    "snapshot_alerts": SNAPSHOT_ALERTS,
    "latest_profile_upsert": LATEST_PROFILE_UPSERT,
    "subscription_conflicts": SUBSCRIPTION_CONFLICTS,
    "referential_check": REFERENTIAL_CHECK,
    "lexicon_override": LEXICON_OVERRIDE,
    "usage_decay_by_status": USAGE_DECAY_BY_STATUS,
}
