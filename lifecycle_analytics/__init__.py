"""Customer-lifecycle analytics on Spark.

From tables of companies, their product accounts and billing ids, daily
conversation counts and invoices, the package computes when customers
activate and succeed, how successes accumulate, what share of recently won
customers succeed each month, and how much revenue each close-month cohort
brings in.  Every operator is a DataFrame-to-DataFrame function built from
Spark's own joins, windows and aggregates; ``plans`` wires them to tables.
"""

__version__ = "0.1.0"
