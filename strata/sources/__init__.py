"""Table schemas, readers and the versioned table store."""

from strata.sources.raw import BRONZE_SCHEMAS, FEED_TABLES, read_table

__all__ = ["BRONZE_SCHEMAS", "FEED_TABLES", "read_table"]
