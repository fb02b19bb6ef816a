"""Reading source tables and publishing results."""

from lifecycle_analytics.sources.sinks import latest_commit, publish, read_published
from lifecycle_analytics.sources.tables import SchemaMismatch, Tables, read_table

__all__ = ["SchemaMismatch", "Tables", "latest_commit", "publish", "read_published",
           "read_table"]
