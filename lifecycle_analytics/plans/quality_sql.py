"""SQL (DuckDB dialect) stating what each data-quality job returns."""

UNMAPPED_CLOSED_COMPANIES = """
SELECT c.id AS company_id, c.name AS company_name, c.close_date
FROM company c
WHERE c.close_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM company_identifiers b
                  WHERE b.company_id = c.id
                    AND (b.account_identifier IS NOT NULL OR b.stripe_company_ids IS NOT NULL))
"""

ORPHAN_INVOICES = """
WITH inv AS (
  SELECT DISTINCT invoice_id, company_id, sent_date, amount FROM billing_invoices)
SELECT i.invoice_id, i.company_id, i.sent_date, i.amount,
       CASE WHEN i.company_id IS NULL THEN 'null_billing_id'
            WHEN EXISTS (SELECT 1 FROM company_identifiers b
                         WHERE lower(trim(b.stripe_company_ids, ' '))
                               = lower(trim(i.company_id, ' ')))
              THEN 'near_match'
            ELSE 'unknown_billing_id' END AS reason
FROM inv i
WHERE i.company_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM company_identifiers b WHERE b.stripe_company_ids = i.company_id)
"""

SHARED_BILLING_IDS = """
SELECT stripe_company_ids AS billing_id, CAST(COUNT(DISTINCT company_id) AS BIGINT) AS companies,
       CAST(COUNT(*) AS BIGINT) AS bridge_rows, MIN(company_id) AS min_company_id
FROM company_identifiers WHERE stripe_company_ids IS NOT NULL
GROUP BY stripe_company_ids HAVING COUNT(DISTINCT company_id) >= 2
"""

DUPLICATE_CONVERSATION_ROWS = """
SELECT account_id, date, total, successful, channel, ingested_at,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM conversation_counts
GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_CONVERSATION_ROWS = """
SELECT date, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(CAST(date AS TIMESTAMP))
                             > 48 * 3600 * 1000000::BIGINT) AS BIGINT) AS late_rows,
       CAST(floor(MAX(epoch_us(ingested_at) - epoch_us(CAST(date AS TIMESTAMP)))
                  / 86400000000.0) AS INTEGER) AS max_delay_days
FROM conversation_counts WHERE date IS NOT NULL GROUP BY date
"""

UNKNOWN_ACCOUNTS = """
SELECT account_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(SUM(total) AS BIGINT) AS volume,
       MIN(date) AS first_date, MAX(date) AS last_date
FROM conversation_counts r
WHERE NOT EXISTS (SELECT 1 FROM company c WHERE c.id = r.account_id)
  AND NOT EXISTS (SELECT 1 FROM company_identifiers b WHERE b.account_identifier = r.account_id)
GROUP BY account_id
"""

MONTHLY_INVOICED_TOTALS = """
WITH inv AS (SELECT DISTINCT invoice_id, sent_date, amount FROM billing_invoices)
SELECT CAST(date_trunc('month', sent_date) AS DATE) AS month,
       CAST(COUNT(*) AS BIGINT) AS invoices,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS net_amount,
       CAST(COALESCE(SUM(amount) FILTER (WHERE amount < 0), 0) AS DECIMAL(38,2)) AS credits
FROM inv WHERE sent_date IS NOT NULL GROUP BY 1
"""

DISTORTED_ACTIVATIONS = """
WITH medians AS (
  SELECT account_id, quantile_disc(total, 0.5) AS median
  FROM conversation_counts WHERE total > 0 GROUP BY account_id),
tagged AS (
  SELECT r.account_id, r.date, r.total, COALESCE(r.total >= 100 * m.median, FALSE) AS implausible
  FROM conversation_counts r LEFT JOIN medians m USING (account_id)),
all_days AS (SELECT account_id, date, SUM(total) AS n FROM tagged WHERE date IS NOT NULL GROUP BY 1, 2),
kept_days AS (
  SELECT account_id, date, SUM(total) AS n FROM tagged
  WHERE date IS NOT NULL AND NOT implausible GROUP BY 1, 2),
first_all AS (
  SELECT account_id, MIN(date) AS day FROM all_days a
  WHERE n IS NOT NULL AND (SELECT SUM(b.n) FROM all_days b WHERE b.account_id = a.account_id
                           AND b.date BETWEEN a.date - 2 AND a.date) >= 350
  GROUP BY account_id),
first_kept AS (
  SELECT account_id, MIN(date) AS day FROM kept_days a
  WHERE n IS NOT NULL AND (SELECT SUM(b.n) FROM kept_days b WHERE b.account_id = a.account_id
                           AND b.date BETWEEN a.date - 2 AND a.date) >= 350
  GROUP BY account_id)
SELECT c.id AS company_id, c.name AS company_name, f.day AS activation_date, k.day AS plausible_date,
       CAST((SELECT COUNT(*) FROM tagged t WHERE t.account_id = c.id AND t.implausible) AS BIGINT)
         AS implausible_rows
FROM company c LEFT JOIN first_all f ON f.account_id = c.id LEFT JOIN first_kept k ON k.account_id = c.id
WHERE c.associated_partner <> '' AND f.day IS DISTINCT FROM k.day
"""
