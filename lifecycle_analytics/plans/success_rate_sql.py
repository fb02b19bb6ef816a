"""SQL (DuckDB dialect) stating what the monthly success-rate jobs return.

Recently closed companies are found by a range join from each report month
to the close dates, and account volume is joined row by row before it is
summed, unlike the Spark plan, which aggregates per account first.
"""

# Report months, recently closed companies, active companies and totals.
MONTHLY_CTES = """
WITH months AS (
  SELECT CAST(g AS DATE) AS month
  FROM generate_series(DATE '2023-01-01', DATE '2023-08-01', INTERVAL 1 MONTH) t(g)),
closed AS (
  SELECT m.month, c.id AS company_id, c.name AS company_name, c.associated_partner
  FROM months m JOIN company c
    ON c.close_date >= m.month - INTERVAL 1 MONTH AND c.close_date < m.month + INTERVAL 1 MONTH),
accounts AS (
  SELECT DISTINCT cl.month, cl.company_id, b.account_identifier AS account_id
  FROM closed cl JOIN company_identifiers b ON b.company_id = cl.company_id
  WHERE b.account_identifier IS NOT NULL),
account_month AS (
  SELECT a.month, a.company_id, a.account_id, SUM(r.total) AS account_total
  FROM accounts a JOIN conversation_counts r
    ON r.account_id = a.account_id AND r.successful
   AND r.date >= a.month AND r.date < a.month + INTERVAL 1 MONTH
  GROUP BY a.month, a.company_id, a.account_id),
active AS (
  SELECT month, company_id, SUM(account_total) AS successful_total,
         arg_max(account_total, account_id) AS last_total
  FROM account_month GROUP BY month, company_id)
"""

RECENTLY_CLOSED = MONTHLY_CTES + """
SELECT month, company_id, company_name FROM closed
"""

COMPANY_ACCOUNTS = MONTHLY_CTES + """
SELECT month, company_id, account_id FROM accounts
"""

MONTHLY_ACCOUNT_SUCCESSES = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, account_id,
       CAST(SUM(total) AS BIGINT) AS successful_total
FROM conversation_counts
WHERE successful AND date >= DATE '2023-01-01' AND date <= DATE '2023-08-31'
GROUP BY 1, 2
"""

MONTHLY_COMPANY_SUCCESSES = MONTHLY_CTES + """
SELECT month, company_id, CAST(successful_total AS BIGINT) AS successful_total FROM active
"""

MONTHLY_COMPANY_SUCCESSES_LAST = MONTHLY_CTES + """
SELECT month, company_id, CAST(last_total AS BIGINT) AS successful_total FROM active
"""

ADJUST_MONTHLY_TOTALS = MONTHLY_CTES + """,
fix AS (
  SELECT month, company_id, SUM(COALESCE(delta, 0)) AS delta
  FROM monthly_adjustments GROUP BY month, company_id)
SELECT a.month, a.company_id,
       CAST(CASE WHEN f.delta IS NULL THEN a.successful_total
                 ELSE COALESCE(a.successful_total, 0) + f.delta END AS BIGINT) AS successful_total
FROM active a LEFT JOIN fix f ON f.month = a.month AND f.company_id = a.company_id
"""

MONTHLY_SUCCESS_RATE = MONTHLY_CTES + """
SELECT m.month, strftime(m.month, '%B') AS month_name,
       CAST(COUNT(a.company_id) AS BIGINT) AS active_companies,
       CAST(COUNT(a.company_id) FILTER (WHERE a.successful_total >= 1500) AS BIGINT)
         AS successful_companies,
       CASE WHEN COUNT(a.company_id) = 0 THEN 0.0
            ELSE 100.0 * COUNT(a.company_id) FILTER (WHERE a.successful_total >= 1500)
                 / COUNT(a.company_id) END AS success_pct
FROM months m LEFT JOIN active a ON a.month = m.month
GROUP BY m.month
"""

MONTHLY_SUCCESS_RATE_LAST = MONTHLY_CTES + """
SELECT m.month, strftime(m.month, '%B') AS month_name,
       CAST(COUNT(a.company_id) AS BIGINT) AS active_companies,
       CAST(COUNT(a.company_id) FILTER (WHERE a.last_total >= 1500) AS BIGINT)
         AS successful_companies,
       CASE WHEN COUNT(a.company_id) = 0 THEN 0.0
            ELSE 100.0 * COUNT(a.company_id) FILTER (WHERE a.last_total >= 1500)
                 / COUNT(a.company_id) END AS success_pct
FROM months m LEFT JOIN active a ON a.month = m.month
GROUP BY m.month
"""

SUCCESS_THRESHOLD_SWEEP = MONTHLY_CTES + """,
thresholds AS (SELECT * FROM (VALUES (500), (1000), (1500), (2000), (3000)) v(threshold))
SELECT m.month, CAST(t.threshold AS BIGINT) AS threshold,
       CAST(COUNT(a.company_id) AS BIGINT) AS active_companies,
       CAST(COUNT(a.company_id) FILTER (WHERE a.successful_total >= t.threshold) AS BIGINT)
         AS successful_companies,
       CASE WHEN COUNT(a.company_id) = 0 THEN 0.0
            ELSE 100.0 * COUNT(a.company_id) FILTER (WHERE a.successful_total >= t.threshold)
                 / COUNT(a.company_id) END AS success_pct
FROM months m CROSS JOIN thresholds t LEFT JOIN active a ON a.month = m.month
GROUP BY m.month, t.threshold
"""

SUCCESS_RATE_BY_PARTNER = MONTHLY_CTES + """
SELECT a.month, c.associated_partner,
       CAST(COUNT(*) AS BIGINT) AS active_companies,
       CAST(COUNT(*) FILTER (WHERE a.successful_total >= 1500) AS BIGINT) AS successful_companies,
       100.0 * COUNT(*) FILTER (WHERE a.successful_total >= 1500) / COUNT(*) AS success_pct
FROM active a JOIN company c ON c.id = a.company_id
GROUP BY a.month, c.associated_partner
"""

INACTIVE_RECENT_CLOSES = MONTHLY_CTES + """
SELECT cl.month, cl.company_id, cl.company_name,
       EXISTS (SELECT 1 FROM company_identifiers b
               WHERE b.company_id = cl.company_id AND b.account_identifier IS NOT NULL)
         AS has_accounts
FROM closed cl
WHERE NOT EXISTS (SELECT 1 FROM active a
                  WHERE a.month = cl.month AND a.company_id = cl.company_id)
"""

SUCCESS_RATE_RESTATEMENT = MONTHLY_CTES + """,
company_rows AS (
  SELECT a.month, a.company_id, r.total,
         r.ingested_at < timezone('UTC', CAST(a.month + INTERVAL 1 MONTH + INTERVAL 3 DAY AS TIMESTAMP))
           AS in_time
  FROM accounts a JOIN conversation_counts r
    ON r.account_id = a.account_id AND r.successful
   AND r.date >= a.month AND r.date < a.month + INTERVAL 1 MONTH),
late AS (
  SELECT month, company_id, SUM(total) AS total FROM company_rows GROUP BY month, company_id),
early AS (
  SELECT month, company_id, SUM(total) AS total FROM company_rows WHERE in_time
  GROUP BY month, company_id),
counted AS (
  SELECT m.month,
         (SELECT COUNT(*) FROM early e WHERE e.month = m.month) AS pa,
         (SELECT COUNT(*) FROM early e WHERE e.month = m.month AND e.total >= 1500) AS ps,
         (SELECT COUNT(*) FROM late l WHERE l.month = m.month) AS fa,
         (SELECT COUNT(*) FROM late l WHERE l.month = m.month AND l.total >= 1500) AS fs
  FROM months m)
SELECT month, CAST(pa AS BIGINT) AS published_active, CAST(ps AS BIGINT) AS published_successful,
       CASE WHEN pa = 0 THEN 0.0 ELSE 100.0 * ps / pa END AS published_pct,
       CAST(fa AS BIGINT) AS final_active, CAST(fs AS BIGINT) AS final_successful,
       CASE WHEN fa = 0 THEN 0.0 ELSE 100.0 * fs / fa END AS final_pct
FROM counted
"""
