"""SQL (DuckDB dialect) stating what the cohort-revenue jobs return.

Here invoice rows are joined to bridge rows one by one before any sum, so
duplicated bridge rows multiply invoice rows; the Spark plan instead counts
bridge rows and aggregates invoices first.
"""

COHORT_CTES = """
WITH cohort AS (
  SELECT id AS company_id, CAST(month(close_date) AS INTEGER) AS cohort_month
  FROM company WHERE close_date >= DATE '2023-01-01' AND close_date <= DATE '2023-08-31'),
billing AS (
  SELECT c.cohort_month, b.stripe_company_ids AS billing_id
  FROM cohort c JOIN company_identifiers b ON b.company_id = c.company_id
  WHERE b.stripe_company_ids IS NOT NULL),
billing_distinct AS (SELECT DISTINCT cohort_month, billing_id FROM billing),
matched AS (
  SELECT bl.cohort_month, bl.billing_id, CAST(month(i.sent_date) AS INTEGER) AS invoice_month,
         i.amount
  FROM billing bl JOIN billing_invoices i ON i.company_id = bl.billing_id
  WHERE i.sent_date >= DATE '2023-01-01' AND i.sent_date <= DATE '2023-08-31'
    AND month(i.sent_date) >= bl.cohort_month),
matched_distinct AS (
  SELECT bl.cohort_month, CAST(month(i.sent_date) AS INTEGER) AS invoice_month, i.amount
  FROM billing_distinct bl JOIN billing_invoices i ON i.company_id = bl.billing_id
  WHERE i.sent_date >= DATE '2023-01-01' AND i.sent_date <= DATE '2023-08-31'
    AND month(i.sent_date) >= bl.cohort_month),
revenue AS (
  SELECT cohort_month, invoice_month, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
  FROM matched GROUP BY cohort_month, invoice_month)
"""

CLOSE_COHORTS = COHORT_CTES + """
SELECT cohort_month, company_id FROM cohort
"""

COHORT_BILLING_IDS = COHORT_CTES + """
SELECT cohort_month, billing_id FROM billing
"""

COHORT_BILLING_IDS_DISTINCT = COHORT_CTES + """
SELECT cohort_month, billing_id FROM billing_distinct
"""

BILLING_MONTHLY_REVENUE = COHORT_CTES + """
SELECT cohort_month, billing_id, invoice_month,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS total_amount
FROM matched GROUP BY cohort_month, billing_id, invoice_month
"""

COHORT_REVENUE = COHORT_CTES + """
SELECT printf('2023-%02d', cohort_month) AS cohort, cohort_month, invoice_month, revenue
FROM revenue
"""

COHORT_REVENUE_DISTINCT = COHORT_CTES + """
SELECT printf('2023-%02d', cohort_month) AS cohort, cohort_month, invoice_month,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue
FROM matched_distinct GROUP BY cohort_month, invoice_month
"""

COHORT_REVENUE_BY_AGE = COHORT_CTES + """
SELECT printf('2023-%02d', g.c) AS cohort, CAST(g.k AS INTEGER) AS month_index, r.revenue
FROM (SELECT c, k FROM range(1, 9) a(c), range(1, 9) b(k)) g
LEFT JOIN revenue r ON r.cohort_month = g.c AND r.invoice_month = g.c + g.k - 1
"""

COHORT_MATRIX = COHORT_CTES + """
SELECT printf('2023-%02d', cohort_month) AS cohort,
       MAX(revenue) FILTER (WHERE invoice_month = 1) AS m1,
       MAX(revenue) FILTER (WHERE invoice_month = 2) AS m2,
       MAX(revenue) FILTER (WHERE invoice_month = 3) AS m3,
       MAX(revenue) FILTER (WHERE invoice_month = 4) AS m4,
       MAX(revenue) FILTER (WHERE invoice_month = 5) AS m5,
       MAX(revenue) FILTER (WHERE invoice_month = 6) AS m6,
       MAX(revenue) FILTER (WHERE invoice_month = 7) AS m7,
       MAX(revenue) FILTER (WHERE invoice_month = 8) AS m8
FROM revenue WHERE revenue IS NOT NULL GROUP BY cohort_month
"""

COHORT_AGE_MATRIX = COHORT_CTES + """
SELECT printf('2023-%02d', cohort_month) AS cohort,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 0) AS a1,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 1) AS a2,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 2) AS a3,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 3) AS a4,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 4) AS a5,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 5) AS a6,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 6) AS a7,
       MAX(revenue) FILTER (WHERE invoice_month - cohort_month = 7) AS a8
FROM revenue WHERE revenue IS NOT NULL GROUP BY cohort_month
"""

COHORT_REVENUE_PER_COMPANY = COHORT_CTES + """
SELECT r.cohort_month, r.invoice_month,
       (SELECT COUNT(*) FROM cohort c WHERE c.cohort_month = r.cohort_month) AS cohort_companies,
       CAST(r.revenue AS DOUBLE)
         / (SELECT COUNT(*) FROM cohort c WHERE c.cohort_month = r.cohort_month)
         AS revenue_per_company
FROM revenue r WHERE r.revenue IS NOT NULL
"""

COHORT_CUMULATIVE_REVENUE = COHORT_CTES + """
SELECT p.cohort_month, CAST(k.m AS INTEGER) AS invoice_month,
       CAST(COALESCE((SELECT SUM(r.revenue) FROM revenue r
                      WHERE r.cohort_month = p.cohort_month AND r.invoice_month <= k.m), 0)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM (SELECT DISTINCT cohort_month FROM revenue WHERE revenue IS NOT NULL) p
JOIN range(1, 9) k(m) ON k.m >= p.cohort_month
"""

COMPANY_MONTHLY_REVENUE = """
WITH links AS (
  SELECT DISTINCT company_id, stripe_company_ids AS billing_id
  FROM company_identifiers WHERE stripe_company_ids IS NOT NULL)
SELECT l.company_id, CAST(date_trunc('month', i.sent_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS invoices, CAST(SUM(i.amount) AS DECIMAL(38,2)) AS revenue
FROM links l JOIN billing_invoices i ON i.company_id = l.billing_id
WHERE i.sent_date IS NOT NULL
GROUP BY 1, 2
"""

# Companies, not billing ids, are counted: a company with several billing ids
# or several invoices in a month counts once.
COHORT_RETENTION = """
WITH cohort AS (
  SELECT id AS company_id, CAST(month(close_date) AS INTEGER) AS cohort_month
  FROM company WHERE close_date >= DATE '2023-01-01' AND close_date <= DATE '2023-08-31'),
sizes AS (
  SELECT cohort_month, COUNT(DISTINCT company_id) AS cohort_companies
  FROM cohort GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, CAST(k AS INTEGER) AS month_index, s.cohort_companies
  FROM sizes s, range(1, 9) a(k) WHERE s.cohort_month + k - 1 <= 8),
invoiced AS (
  SELECT DISTINCT c.cohort_month, c.company_id,
         CAST(month(i.sent_date) AS INTEGER) - c.cohort_month + 1 AS month_index
  FROM cohort c JOIN company_identifiers b ON b.company_id = c.company_id
  JOIN billing_invoices i ON i.company_id = b.stripe_company_ids
  WHERE i.sent_date >= DATE '2023-01-01' AND i.sent_date <= DATE '2023-08-31'
    AND month(i.sent_date) >= c.cohort_month),
counts AS (
  SELECT cohort_month, month_index, COUNT(*) AS invoiced_companies
  FROM invoiced GROUP BY cohort_month, month_index)
SELECT printf('2023-%02d', g.cohort_month) AS cohort, g.cohort_month, g.month_index,
       g.cohort_companies, COALESCE(n.invoiced_companies, 0) AS invoiced_companies,
       100.0 * COALESCE(n.invoiced_companies, 0) / g.cohort_companies AS retention_pct
FROM grid g LEFT JOIN counts n ON n.cohort_month = g.cohort_month AND n.month_index = g.month_index
"""

COHORT_USAGE_RETENTION = """
WITH cohort AS (
  SELECT id AS company_id, CAST(month(close_date) AS INTEGER) AS cohort_month
  FROM company WHERE close_date >= DATE '2023-01-01' AND close_date <= DATE '2023-08-31'),
sizes AS (
  SELECT cohort_month, COUNT(DISTINCT company_id) AS cohort_companies
  FROM cohort GROUP BY cohort_month),
grid AS (
  SELECT s.cohort_month, CAST(k AS INTEGER) AS month_index, s.cohort_companies
  FROM sizes s, range(1, 9) a(k) WHERE s.cohort_month + k - 1 <= 8),
active AS (
  SELECT DISTINCT c.cohort_month, c.company_id,
         CAST(month(v.date) AS INTEGER) - c.cohort_month + 1 AS month_index
  FROM cohort c JOIN company_identifiers b ON b.company_id = c.company_id
  JOIN conversation_counts v ON v.account_id = b.account_identifier
  WHERE v.date >= DATE '2023-01-01' AND v.date <= DATE '2023-08-31' AND v.total > 0
    AND month(v.date) >= c.cohort_month),
counts AS (
  SELECT cohort_month, month_index, COUNT(*) AS active_companies
  FROM active GROUP BY cohort_month, month_index)
SELECT printf('2023-%02d', g.cohort_month) AS cohort, g.cohort_month, g.month_index,
       g.cohort_companies, COALESCE(n.active_companies, 0) AS active_companies,
       100.0 * COALESCE(n.active_companies, 0) / g.cohort_companies AS retention_pct
FROM grid g LEFT JOIN counts n ON n.cohort_month = g.cohort_month AND n.month_index = g.month_index
"""

FIRST_INVOICE_AFTER_CLOSE = """
WITH closed AS (
  SELECT id AS company_id, CAST(month(close_date) AS INTEGER) AS cohort_month, close_date
  FROM company WHERE close_date >= DATE '2023-01-01' AND close_date <= DATE '2023-08-31'),
firsts AS (
  SELECT c.company_id, MIN(i.sent_date) AS first_invoice_date
  FROM closed c JOIN company_identifiers b ON b.company_id = c.company_id
  JOIN billing_invoices i ON i.company_id = b.stripe_company_ids AND i.sent_date >= c.close_date
  GROUP BY c.company_id)
SELECT c.company_id, c.cohort_month, c.close_date, f.first_invoice_date,
       CAST(date_diff('day', c.close_date, f.first_invoice_date) AS INTEGER)
         AS days_to_first_invoice
FROM closed c LEFT JOIN firsts f ON f.company_id = c.company_id
"""

BILLING_LAG_BY_COHORT = """
WITH lag AS (""" + FIRST_INVOICE_AFTER_CLOSE + """)
SELECT printf('2023-%02d', cohort_month) AS cohort, cohort_month, COUNT(*) AS companies,
       COUNT(days_to_first_invoice) AS invoiced_companies,
       COUNT(*) FILTER (WHERE days_to_first_invoice <= 30) AS within_30_days,
       COUNT(*) FILTER (WHERE days_to_first_invoice <= 90) AS within_90_days,
       AVG(days_to_first_invoice) AS avg_days_to_first_invoice
FROM lag GROUP BY cohort_month
"""

PARTNER_BILLING_LAG = """
WITH lag AS (""" + FIRST_INVOICE_AFTER_CLOSE + """)
SELECT lower(trim(c.associated_partner, ' ')) AS partner_code, printf('2023-%02d', cohort_month) AS cohort,
       COUNT(*) AS companies, COUNT(*) FILTER (WHERE days_to_first_invoice <= 30) AS invoiced_30,
       COUNT(*) FILTER (WHERE days_to_first_invoice <= 90) AS invoiced_90,
       100.0 * COUNT(*) FILTER (WHERE days_to_first_invoice <= 30) / COUNT(*) AS pct_30,
       100.0 * COUNT(*) FILTER (WHERE days_to_first_invoice <= 90) / COUNT(*) AS pct_90
FROM lag JOIN company c ON c.id = lag.company_id
WHERE c.associated_partner <> '' GROUP BY ALL
"""
