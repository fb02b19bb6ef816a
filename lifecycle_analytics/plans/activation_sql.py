"""SQL (DuckDB dialect) stating what the activation-and-success jobs return.

Each constant states what the job of the same name returns, over views named
after the source tables.  It is written independently of the Spark plan: the
trailing window is a self-join on a day range and running volumes are
correlated sums, so the two agree only if both read the rules alike.
"""

# Partner companies with activation and success dates, as CTEs.
PARTNER_LIFECYCLE_CTES = """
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
partner AS (
  SELECT c.id AS company_id, c.name AS company_name, c.associated_partner, c.close_date,
         a.activation_date
  FROM company c LEFT JOIN activation a ON a.account_id = c.id
  WHERE c.associated_partner IS NOT NULL AND c.associated_partner <> ''),
success_days AS (
  SELECT account_id, date, SUM(total) AS day_total
  FROM conversation_counts WHERE successful AND date IS NOT NULL GROUP BY account_id, date),
running AS (
  SELECT p.company_id, s.date,
         (SELECT SUM(s2.day_total) FROM success_days s2
          WHERE s2.account_id = p.company_id
            AND s2.date BETWEEN p.activation_date AND s.date) AS cum_total
  FROM partner p JOIN success_days s
    ON s.account_id = p.company_id
   AND s.date BETWEEN p.activation_date AND p.activation_date + 60),
reached AS (
  SELECT company_id, MIN(date) FILTER (WHERE cum_total >= 500) AS success_date,
         MAX(cum_total) AS peak
  FROM running GROUP BY company_id),
lifecycle AS (
  SELECT p.*, r.success_date,
         CASE WHEN r.success_date IS NOT NULL THEN r.peak END AS cum_total
  FROM partner p LEFT JOIN reached r USING (company_id))
"""

DAILY_TOTALS = """
SELECT account_id, date, CAST(SUM(total) AS BIGINT) AS daily_total
FROM conversation_counts WHERE date IS NOT NULL
GROUP BY account_id, date
"""

ROLLING_TOTALS = PARTNER_LIFECYCLE_CTES + """
SELECT account_id, date, CAST(trailing_total AS BIGINT) AS rolling_total FROM trail3
"""

FIRST_ACTIVATION = PARTNER_LIFECYCLE_CTES + """
SELECT account_id, activation_date FROM activation
"""

PARTNER_ACTIVATIONS = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, company_name, activation_date FROM partner
"""

POST_ACTIVATION_CUMULATIVE = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, date, CAST(cum_total AS BIGINT) AS cum_total FROM running
"""

SUCCESS_DATES = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, success_date, CAST(cum_total AS BIGINT) AS cum_total FROM lifecycle
"""

SHIFT_SUCCESS_DATES = PARTNER_LIFECYCLE_CTES + """,
shift AS (
  SELECT company_id, SUM(COALESCE(offset_days, 0)) AS days
  FROM success_offsets GROUP BY company_id)
SELECT l.company_id,
       CAST(l.success_date + CAST(COALESCE(s.days, 0) AS INTEGER) AS DATE) AS success_date,
       CAST(l.cum_total AS BIGINT) AS cum_total
FROM lifecycle l LEFT JOIN shift s USING (company_id)
"""

SUCCESSFUL_COMPANIES = PARTNER_LIFECYCLE_CTES + """
SELECT company_id, success_date, CAST(cum_total AS BIGINT) AS cum_total
FROM lifecycle WHERE cum_total >= 500
"""

WEEKLY_CUMULATIVE_SUCCESSES = PARTNER_LIFECYCLE_CTES + """,
weeks AS (
  SELECT CAST(success_date + CAST((8 - dayofweek(success_date)) % 7 AS INTEGER) AS DATE)
         AS week_end
  FROM lifecycle
  WHERE success_date >= DATE '2023-01-01' AND success_date < DATE '2024-01-01'),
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
