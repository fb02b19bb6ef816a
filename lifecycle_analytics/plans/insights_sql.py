"""SQL (DuckDB dialect) stating what the partner insight jobs return."""

from lifecycle_analytics.plans.activation_sql import PARTNER_LIFECYCLE_CTES

PARTNER_FUNNEL = PARTNER_LIFECYCLE_CTES + """
SELECT associated_partner, CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(COUNT(activation_date) AS BIGINT) AS activated,
       CAST(COUNT(success_date) AS BIGINT) AS succeeded
FROM lifecycle GROUP BY associated_partner
"""

ACTIVATION_DELAY = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, associated_partner, close_date, activation_date,
       CAST(activation_date - close_date AS INTEGER) AS days_to_activation
FROM lifecycle WHERE close_date IS NOT NULL AND activation_date IS NOT NULL
"""

ACTIVATION_TO_SUCCESS_DAYS = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, activation_date, success_date,
       CAST(success_date - activation_date AS INTEGER) AS days_to_success
FROM lifecycle WHERE success_date IS NOT NULL
"""

MONTHLY_ACTIVATIONS = PARTNER_LIFECYCLE_CTES + """,
months AS (
  SELECT CAST(date_trunc('month', activation_date) AS DATE) AS month FROM lifecycle
  WHERE activation_date IS NOT NULL
  UNION
  SELECT CAST(date_trunc('month', success_date) AS DATE) FROM lifecycle
  WHERE success_date IS NOT NULL)
SELECT m.month,
       CAST((SELECT COUNT(*) FROM lifecycle l
             WHERE date_trunc('month', l.activation_date) = m.month) AS BIGINT) AS activations,
       CAST((SELECT COUNT(*) FROM lifecycle l
             WHERE date_trunc('month', l.success_date) = m.month) AS BIGINT) AS successes
FROM months m
"""

WEEKLY_CUMULATIVE_ACTIVATIONS = PARTNER_LIFECYCLE_CTES + """,
dates AS (
  SELECT activation_date AS day, 1 AS activated, 0 AS succeeded FROM lifecycle
  UNION ALL SELECT success_date, 0, 1 FROM lifecycle),
weeks AS (
  SELECT CAST(day + CAST((8 - dayofweek(day)) % 7 AS INTEGER) AS DATE) AS week_end,
         activated, succeeded
  FROM dates WHERE day >= DATE '2023-01-01' AND day < DATE '2024-01-01'),
spine AS (
  SELECT CAST(g AS DATE) AS week_end
  FROM (SELECT MIN(week_end) AS lo, MAX(week_end) AS hi FROM weeks) b,
       generate_series(b.lo, b.hi, INTERVAL 7 DAY) t(g)
  WHERE b.lo IS NOT NULL),
counted AS (
  SELECT s.week_end, COALESCE(SUM(activated), 0) AS a, COALESCE(SUM(succeeded), 0) AS s
  FROM spine s LEFT JOIN weeks w ON w.week_end = s.week_end GROUP BY s.week_end)
SELECT week_end, CAST(a AS BIGINT) AS new_companies,
       CAST(SUM(a) OVER (ORDER BY week_end) AS BIGINT) AS cumulative_companies,
       CAST(s AS BIGINT) AS new_successes,
       CAST(SUM(s) OVER (ORDER BY week_end) AS BIGINT) AS cumulative_successes
FROM counted
"""

TOP_PARTNERS_BY_SUCCESSES = PARTNER_LIFECYCLE_CTES + """,
counts AS (
  SELECT associated_partner, COUNT(*) AS successes FROM lifecycle
  WHERE success_date IS NOT NULL GROUP BY associated_partner)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY successes DESC, associated_partner COLLATE "binary")
            AS INTEGER) AS rank,
       associated_partner, CAST(successes AS BIGINT) AS successes
FROM counts
ORDER BY successes DESC, associated_partner COLLATE "binary" LIMIT 10
"""

REVENUE_BY_SUCCESS_STATUS = PARTNER_LIFECYCLE_CTES + """,
links AS (
  SELECT DISTINCT company_id, stripe_company_ids AS billing_id
  FROM company_identifiers WHERE stripe_company_ids IS NOT NULL),
company_revenue AS (
  SELECT l.company_id, SUM(i.amount) AS revenue
  FROM links l JOIN billing_invoices i ON i.company_id = l.billing_id
  WHERE i.sent_date >= DATE '2023-01-01' AND i.sent_date <= DATE '2023-12-31'
  GROUP BY l.company_id)
SELECT CASE WHEN success_date IS NOT NULL THEN 'succeeded'
            WHEN activation_date IS NOT NULL THEN 'activated'
            ELSE 'not_activated' END AS status,
       CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(COALESCE(SUM(r.revenue), 0) AS DECIMAL(38,2)) AS revenue
FROM lifecycle l LEFT JOIN company_revenue r USING (company_id)
GROUP BY 1
"""

ACTIVATION_THRESHOLD_SWEEP = """
WITH thresholds AS (
  SELECT * FROM (VALUES (200), (350), (500), (750), (1000)) v(threshold)),
day_rows AS (
  SELECT account_id, date, SUM(total) AS day_total
  FROM conversation_counts WHERE date IS NOT NULL GROUP BY account_id, date),
trail3 AS (
  SELECT a.account_id, a.date,
         CASE WHEN a.day_total IS NOT NULL THEN SUM(b.day_total) END AS trailing_total
  FROM day_rows a JOIN day_rows b
    ON b.account_id = a.account_id AND b.date BETWEEN a.date - 2 AND a.date
  GROUP BY a.account_id, a.date, a.day_total),
partner AS (
  SELECT id AS company_id FROM company
  WHERE associated_partner IS NOT NULL AND associated_partner <> ''),
activation AS (
  SELECT p.company_id, t.threshold, MIN(r.date) AS activation_date
  FROM partner p JOIN trail3 r ON r.account_id = p.company_id
  JOIN thresholds t ON r.trailing_total >= t.threshold
  GROUP BY p.company_id, t.threshold),
success_days AS (
  SELECT account_id, date, SUM(total) AS day_total
  FROM conversation_counts WHERE successful AND date IS NOT NULL GROUP BY account_id, date),
running AS (
  SELECT a.company_id, a.threshold, s.date,
         (SELECT SUM(s2.day_total) FROM success_days s2
          WHERE s2.account_id = a.company_id
            AND s2.date BETWEEN a.activation_date AND s.date) AS cum_total
  FROM activation a JOIN success_days s
    ON s.account_id = a.company_id
   AND s.date BETWEEN a.activation_date AND a.activation_date + 60),
succeeded AS (
  SELECT DISTINCT company_id, threshold FROM running WHERE cum_total >= 500)
SELECT CAST(t.threshold AS BIGINT) AS threshold,
       CAST((SELECT COUNT(*) FROM activation a WHERE a.threshold = t.threshold) AS BIGINT)
         AS activated,
       CAST((SELECT COUNT(*) FROM succeeded s WHERE s.threshold = t.threshold) AS BIGINT)
         AS succeeded
FROM thresholds t
"""

COHORT_SUCCESS_RATE = """
WITH day_rows AS (
  SELECT account_id, date, SUM(total) AS day_total
  FROM conversation_counts WHERE date IS NOT NULL GROUP BY account_id, date),
trail3 AS (
  SELECT a.account_id, a.date,
         CASE WHEN a.day_total IS NOT NULL THEN SUM(b.day_total) END AS trailing_total
  FROM day_rows a JOIN day_rows b
    ON b.account_id = a.account_id AND b.date BETWEEN a.date - 2 AND a.date
  GROUP BY a.account_id, a.date, a.day_total),
activation AS (
  SELECT account_id, MIN(date) AS activation_date FROM trail3
  WHERE trailing_total >= 350 GROUP BY account_id),
cohort AS (
  SELECT c.id AS company_id, CAST(month(c.close_date) AS INTEGER) AS cohort_month,
         a.activation_date
  FROM company c LEFT JOIN activation a ON a.account_id = c.id
  WHERE c.close_date >= DATE '2023-01-01' AND c.close_date <= DATE '2023-08-31'),
success_days AS (
  SELECT account_id, date, SUM(total) AS day_total
  FROM conversation_counts WHERE successful AND date IS NOT NULL GROUP BY account_id, date),
running AS (
  SELECT c.company_id, s.date,
         (SELECT SUM(s2.day_total) FROM success_days s2
          WHERE s2.account_id = c.company_id
            AND s2.date BETWEEN c.activation_date AND s.date) AS cum_total
  FROM cohort c JOIN success_days s
    ON s.account_id = c.company_id
   AND s.date BETWEEN c.activation_date AND c.activation_date + 60),
succeeded AS (SELECT DISTINCT company_id FROM running WHERE cum_total >= 500)
SELECT printf('2023-%02d', c.cohort_month) AS cohort, c.cohort_month,
       CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(COUNT(c.activation_date) AS BIGINT) AS activated,
       CAST(COUNT(s.company_id) AS BIGINT) AS succeeded,
       100.0 * COUNT(s.company_id) / COUNT(*) AS success_pct
FROM cohort c LEFT JOIN succeeded s USING (company_id)
GROUP BY c.cohort_month
"""

REVENUE_AFTER_SUCCESS = PARTNER_LIFECYCLE_CTES + """,
links AS (
  SELECT DISTINCT company_id, stripe_company_ids AS billing_id
  FROM company_identifiers WHERE stripe_company_ids IS NOT NULL),
company_month AS (
  SELECT l.company_id, date_trunc('month', i.sent_date) AS month,
         date_trunc('month', s.success_date) AS success_month, SUM(i.amount) AS revenue
  FROM lifecycle s JOIN links l USING (company_id)
  JOIN billing_invoices i ON i.company_id = l.billing_id
  WHERE s.success_date IS NOT NULL AND i.sent_date IS NOT NULL
  GROUP BY 1, 2, 3)
SELECT CAST(date_diff('month', success_month, month) AS INTEGER) AS months_from_success,
       CAST(COUNT(*) AS BIGINT) AS companies, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM company_month GROUP BY 1
"""

PARTNER_COHORT_SUCCESS = PARTNER_LIFECYCLE_CTES + """
SELECT associated_partner, printf('2023-%02d', month(close_date)) AS cohort,
       CAST(month(close_date) AS INTEGER) AS cohort_month,
       CAST(COUNT(*) AS BIGINT) AS companies,
       CAST(COUNT(activation_date) AS BIGINT) AS activated,
       CAST(COUNT(success_date) AS BIGINT) AS succeeded,
       100.0 * COUNT(success_date) / COUNT(*) AS success_pct
FROM lifecycle
WHERE close_date >= DATE '2023-01-01' AND close_date <= DATE '2023-08-31'
GROUP BY associated_partner, month(close_date)
"""

TIME_TO_SUCCESS_CURVE = PARTNER_LIFECYCLE_CTES.replace(
    "WHERE c.associated_partner IS NOT NULL AND c.associated_partner <> ''", "") + """,
followed AS (
  SELECT COALESCE(associated_partner, '') <> '' AS partner_sourced, success_date IS NOT NULL AS success,
         CASE WHEN success_date IS NOT NULL THEN success_date - activation_date
              ELSE LEAST((SELECT MAX(date) FROM conversation_counts) - activation_date, 60) END AS last_day
  FROM lifecycle WHERE activation_date IS NOT NULL),
risk AS (
  SELECT f.partner_sourced, d.day, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE f.success AND f.last_day = d.day) AS successes
  FROM followed f JOIN range(0, 61) d(day) ON d.day <= f.last_day GROUP BY 1, 2)
SELECT r.partner_sourced, CAST(r.day AS INTEGER) AS day, r.at_risk, r.successes,
       1 - (SELECT PRODUCT(1 - e.successes / e.at_risk) FROM risk e
            WHERE e.partner_sourced = r.partner_sourced AND e.day <= r.day) AS success_share
FROM risk r
"""
