"""SQL (DuckDB dialect) stating what the customer-history jobs return."""

USAGE_SPELLS = """
WITH used AS (
  SELECT account_id, date, SUM(total) AS n FROM conversation_counts
  WHERE date IS NOT NULL GROUP BY account_id, date HAVING SUM(total) > 0),
starts AS (
  SELECT account_id, date FROM used u
  WHERE NOT EXISTS (SELECT 1 FROM used p WHERE p.account_id = u.account_id
                    AND p.date < u.date AND p.date >= u.date - 30)),
numbered AS (
  SELECT u.*, (SELECT COUNT(*) FROM starts s
               WHERE s.account_id = u.account_id AND s.date <= u.date) AS spell
  FROM used u)
SELECT account_id, CAST(spell AS INTEGER) AS spell, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS active_days, CAST(SUM(n) AS BIGINT) AS conversations,
       MAX(date) < (SELECT MAX(date) FROM used) - 30 AS ended
FROM numbered GROUP BY account_id, spell
"""

USAGE_BILLING_GAPS = """
WITH months AS (
  SELECT date_trunc('month', date) AS month FROM conversation_counts WHERE date IS NOT NULL
  INTERSECT
  SELECT date_trunc('month', sent_date) FROM billing_invoices WHERE sent_date IS NOT NULL),
accounts AS (SELECT DISTINCT company_id, account_identifier AS account_id FROM company_identifiers),
ids AS (SELECT DISTINCT company_id, stripe_company_ids AS billing_id FROM company_identifiers),
inv AS (SELECT DISTINCT * FROM billing_invoices),
both_sides AS (
  SELECT a.company_id, date_trunc('month', r.date) AS month, r.total AS conversations, NULL AS amount
  FROM accounts a JOIN conversation_counts r ON r.account_id = a.account_id
  UNION ALL
  SELECT b.company_id, date_trunc('month', i.sent_date), NULL, i.amount
  FROM ids b JOIN inv i ON i.company_id = b.billing_id),
summed AS (
  SELECT month, company_id, COALESCE(SUM(conversations), 0) AS n, COALESCE(SUM(amount), 0) AS amount
  FROM both_sides WHERE month IN (SELECT month FROM months) GROUP BY month, company_id)
SELECT CAST(s.month AS DATE) AS month, s.company_id, c.name AS company_name,
       CASE WHEN s.n > 0 THEN 'unbilled' ELSE 'unused' END AS gap,
       CAST(s.n AS BIGINT) AS conversations, CAST(s.amount AS DECIMAL(38,2)) AS amount
FROM summed s JOIN company c ON c.id = s.company_id
WHERE (s.n > 0 AND s.amount <= 0) OR (s.n <= 0 AND s.amount > 0)
"""

_USE_CTES = """
WITH used AS (SELECT account_id, date FROM conversation_counts WHERE date IS NOT NULL
              GROUP BY account_id, date HAVING SUM(total) > 0)
"""

TRAILING_ACTIVE_ACCOUNTS = _USE_CTES + """
SELECT CAST(d.day AS DATE) AS date,
       (SELECT COUNT(*) FROM used u WHERE u.date = d.day) AS active_day,
       (SELECT COUNT(DISTINCT account_id) FROM used u WHERE u.date BETWEEN d.day - 27 AND d.day) AS active_28
FROM (SELECT CAST(UNNEST(generate_series(MIN(date), MAX(date), INTERVAL 1 DAY)) AS DATE) AS day FROM used) d
"""

USAGE_BEFORE_INVOICE = _USE_CTES + """
SELECT i.invoice_id, i.company_id AS billing_id, i.sent_date, i.amount, MAX(u.date) AS last_use_date,
       CAST(i.sent_date - MAX(u.date) AS INTEGER) AS days_since_use
FROM (SELECT DISTINCT * FROM billing_invoices WHERE sent_date IS NOT NULL) i
LEFT JOIN company_identifiers b ON b.stripe_company_ids = i.company_id
LEFT JOIN company_identifiers a ON a.company_id = b.company_id
LEFT JOIN used u ON u.account_id = a.account_identifier AND u.date < i.sent_date
WHERE i.company_id IN (SELECT stripe_company_ids FROM company_identifiers WHERE stripe_company_ids IS NOT NULL)
GROUP BY i.invoice_id, i.company_id, i.sent_date, i.amount
"""

SIMILAR_COMPANY_NAMES = r"""
WITH plain AS (
  SELECT name, COUNT(*) AS n, MIN(id) AS id
  FROM (SELECT id, TRIM(REGEXP_REPLACE(LOWER(name), '[ \t\r\n]+', ' ', 'g')) AS name FROM company)
  WHERE name <> '' GROUP BY name)
SELECT a.name AS name_a, b.name AS name_b, a.n AS companies_a, b.n AS companies_b,
       a.id AS company_id_a, b.id AS company_id_b
FROM plain a JOIN plain b ON a.name < b.name AND ABS(LENGTH(a.name) - LENGTH(b.name)) <= 1
WHERE CASE WHEN LENGTH(a.name) = LENGTH(b.name)
           THEN list_sum([CAST(x[1] <> x[2] AS INT) FOR x IN list_zip(string_split(a.name, ''), string_split(b.name, ''))]) = 1
           ELSE list_contains([CASE WHEN LENGTH(a.name) > LENGTH(b.name) THEN a.name[:i - 1] || a.name[i + 1:]
                                    ELSE b.name[:i - 1] || b.name[i + 1:] END
                               FOR i IN range(1, GREATEST(LENGTH(a.name), LENGTH(b.name)) + 1)],
                              CASE WHEN LENGTH(a.name) > LENGTH(b.name) THEN b.name ELSE a.name END) END
"""
