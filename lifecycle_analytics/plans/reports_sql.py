"""SQL (DuckDB dialect) stating what the whole report jobs, loads and merges return."""

from lifecycle_analytics.plans.activation_sql import PARTNER_LIFECYCLE_CTES
from lifecycle_analytics.plans import cohorts_sql
from lifecycle_analytics.plans.success_rate_sql import MONTHLY_CTES

ACTIVATION_REPORT = PARTNER_LIFECYCLE_CTES + """,
shift AS (
  SELECT company_id, SUM(COALESCE(offset_days, 0)) AS days
  FROM success_offsets GROUP BY company_id),
shifted AS (
  SELECT CAST(l.success_date + CAST(COALESCE(s.days, 0) AS INTEGER) AS DATE) AS d
  FROM lifecycle l LEFT JOIN shift s USING (company_id)),
weeks AS (
  SELECT CAST(d + CAST((8 - dayofweek(d)) % 7 AS INTEGER) AS DATE) AS week_end
  FROM shifted WHERE d >= DATE '2023-01-01' AND d < DATE '2024-01-01'),
spine AS (
  SELECT CAST(g AS DATE) AS week_end
  FROM (SELECT MIN(week_end) AS lo, MAX(week_end) AS hi FROM weeks) b,
       generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(g)
  WHERE b.lo IS NOT NULL),
counted AS (
  SELECT s.week_end, (SELECT COUNT(*) FROM weeks w WHERE w.week_end = s.week_end) AS n
  FROM spine s)
SELECT week_end, CAST(n AS BIGINT) AS new_companies,
       CAST(SUM(n) OVER (ORDER BY week_end) AS BIGINT) AS cumulative_companies
FROM counted
"""

SUCCESS_RATE_REPORT = MONTHLY_CTES + """,
fix AS (
  SELECT month, company_id, SUM(COALESCE(delta, 0)) AS delta
  FROM monthly_adjustments GROUP BY month, company_id),
adjusted AS (
  SELECT a.month, a.company_id,
         CASE WHEN f.delta IS NULL THEN a.successful_total
              ELSE COALESCE(a.successful_total, 0) + f.delta END AS total
  FROM active a LEFT JOIN fix f ON f.month = a.month AND f.company_id = a.company_id)
SELECT m.month, strftime(m.month, '%B') AS month_name,
       CAST(COUNT(a.company_id) AS BIGINT) AS active_companies,
       CAST(COUNT(a.company_id) FILTER (WHERE a.total >= 1500) AS BIGINT) AS successful_companies,
       CASE WHEN COUNT(a.company_id) = 0 THEN 0.0
            ELSE 100.0 * COUNT(a.company_id) FILTER (WHERE a.total >= 1500)
                 / COUNT(a.company_id) END AS success_pct
FROM months m LEFT JOIN adjusted a ON a.month = m.month
GROUP BY m.month
"""

COHORT_REVENUE_REPORT = cohorts_sql.COHORT_MATRIX

LOAD_CONVERSATION_COUNTS = """
SELECT account_id, date, total, successful, channel, ingested_at
FROM conversation_counts WHERE account_id IS NOT NULL AND date IS NOT NULL
"""

LOAD_COMPANY = """
SELECT id, name, associated_partner, close_date FROM company
WHERE id IN (SELECT id FROM company WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) = 1)
"""

LOAD_COMPANY_IDENTIFIERS = """
SELECT company_id, account_identifier, stripe_company_ids FROM company_identifiers
WHERE company_id IS NOT NULL
  AND (account_identifier IS NOT NULL OR stripe_company_ids IS NOT NULL)
"""

LOAD_BILLING_INVOICES = """
SELECT DISTINCT invoice_id, company_id, sent_date, amount FROM billing_invoices
WHERE invoice_id IS NOT NULL AND company_id IS NOT NULL AND sent_date IS NOT NULL
  AND amount IS NOT NULL
"""

UPSERT_INVOICES = """
SELECT DISTINCT invoice_id, company_id, sent_date, amount FROM billing_invoices
"""

STREAMING_MONTHLY_ACCOUNT_SUCCESSES = """
SELECT CAST(date_trunc('month', date) AS DATE) AS month, account_id,
       CAST(SUM(total) AS BIGINT) AS successful_total
FROM conversation_counts WHERE successful AND date IS NOT NULL
GROUP BY 1, 2
"""

COMPANY_LIFECYCLE_REPORT = PARTNER_LIFECYCLE_CTES.replace(
    "WHERE c.associated_partner IS NOT NULL AND c.associated_partner <> ''", "") + """,
company_invoices AS (
  SELECT DISTINCT b.company_id, i.invoice_id, i.sent_date, i.amount
  FROM company_identifiers b JOIN billing_invoices i ON i.company_id = b.stripe_company_ids)
SELECT l.company_id, l.company_name, l.associated_partner, l.close_date,
       (SELECT MAX(r.date) FROM conversation_counts r WHERE r.account_id = l.company_id AND r.total > 0)
         AS last_usage_date,
       l.activation_date, l.success_date,
       (SELECT MIN(i.sent_date) FROM company_invoices i WHERE i.company_id = l.company_id)
         AS first_invoice_date,
       CAST(COALESCE((SELECT SUM(i.amount) FROM company_invoices i WHERE i.company_id = l.company_id), 0)
            AS DECIMAL(38,2)) AS revenue
FROM lifecycle l
"""

REVENUE_MOVEMENT_REPORT = """
WITH monthly AS (
  SELECT company_id AS customer, date_trunc('month', sent_date) AS month, SUM(amount) AS revenue
  FROM (SELECT DISTINCT * FROM billing_invoices)
  WHERE company_id IS NOT NULL AND sent_date IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2),
pairs AS (
  SELECT COALESCE(a.month, b.month + INTERVAL 1 MONTH) AS month, COALESCE(a.customer, b.customer) AS customer,
         a.revenue AS now, b.revenue AS earlier
  FROM monthly a FULL JOIN monthly b ON b.customer = a.customer AND b.month + INTERVAL 1 MONTH = a.month),
moves AS (
  SELECT p.month, COALESCE(now, 0) - COALESCE(earlier, 0) AS change,
         CASE WHEN now IS NULL THEN 'lost'
              WHEN earlier IS NOT NULL THEN
                CASE WHEN now > earlier THEN 'grown' WHEN now < earlier THEN 'shrunk' ELSE 'unchanged' END
              WHEN EXISTS (SELECT 1 FROM monthly m WHERE m.customer = p.customer AND m.month < p.month)
                THEN 'returned'
              ELSE 'new' END AS movement
  FROM pairs p WHERE p.month <= (SELECT MAX(month) FROM monthly))
SELECT CAST(month AS DATE) AS month, movement, CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(change) AS DECIMAL(38,2)) AS revenue_change
FROM moves GROUP BY month, movement
"""

COMPANY_MONTHLY_FACTS = """
WITH links AS (SELECT DISTINCT company_id, account_identifier AS account_id FROM company_identifiers
               WHERE account_identifier IS NOT NULL),
use_rows AS (SELECT l.company_id, c.date, c.total, c.successful FROM links l JOIN conversation_counts c USING (account_id)
             WHERE c.date IS NOT NULL),
invoice_rows AS (
  SELECT DISTINCT b.company_id, i.invoice_id, i.sent_date, i.amount
  FROM company_identifiers b JOIN billing_invoices i ON i.company_id = b.stripe_company_ids WHERE i.sent_date IS NOT NULL),
first AS (
  SELECT k.id AS company_id, k.close_date,
         LEAST(k.close_date, (SELECT MIN(date) FROM use_rows u WHERE u.company_id = k.id),
               (SELECT MIN(sent_date) FROM invoice_rows i WHERE i.company_id = k.id)) AS day
  FROM company k),
months AS (
  SELECT company_id, close_date, CAST(UNNEST(generate_series(date_trunc('month', day), date_trunc('month', GREATEST(
           (SELECT MAX(date) FROM conversation_counts), (SELECT MAX(sent_date) FROM billing_invoices))), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM first WHERE day IS NOT NULL),
daily AS (SELECT company_id, date, SUM(total) AS total, SUM(total) FILTER (WHERE successful) AS good
          FROM use_rows GROUP BY 1, 2),
used AS (SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS month, SUM(total) AS total, SUM(good) AS good,
                COUNT(*) FILTER (WHERE total > 0) AS days FROM daily GROUP BY 1, 2),
billed AS (SELECT company_id, CAST(date_trunc('month', sent_date) AS DATE) AS month, SUM(amount) AS amount
           FROM invoice_rows GROUP BY 1, 2)
SELECT m.company_id, m.month, CAST(datediff('month', m.close_date, m.month) AS INTEGER) AS months_since_close,
       CAST(COALESCE(u.total, 0) AS BIGINT) AS conversations, CAST(COALESCE(u.good, 0) AS BIGINT) AS successful_conversations,
       COALESCE(u.days, 0) AS active_days, CAST(COALESCE(b.amount, 0) AS DECIMAL(38,2)) AS revenue
FROM months m LEFT JOIN used u ON u.company_id = m.company_id AND u.month = m.month
LEFT JOIN billed b ON b.company_id = m.company_id AND b.month = m.month
"""
