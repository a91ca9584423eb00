"""Readers with explicit schemas, change-feed flattening, JDBC reads and sinks."""

from floorline.sources.worklog import (
    LIST_FIELDS,
    SNAPSHOT_SCHEMA,
    PAGE_SCHEMA,
    read_snapshot,
    read_pages,
    read_json_pages,
    page_items,
    feed_revisions,
)
from floorline.sources.erp import ERP_TABLES, read_erp_tables, read_sql_source

__all__ = [
    "LIST_FIELDS",
    "SNAPSHOT_SCHEMA",
    "PAGE_SCHEMA",
    "read_snapshot",
    "read_pages",
    "read_json_pages",
    "page_items",
    "feed_revisions",
    "ERP_TABLES",
    "read_erp_tables",
    "read_sql_source",
]
