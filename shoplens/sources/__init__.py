"""Table schemas, the retail table bundle and CSV readers."""

from shoplens.sources.tables import (
    RETAIL_TABLES, SCHEMAS, RetailTables, load_tables, read_table,
    register_views, csv_scan, wordlist_scan,
)

__all__ = ["RETAIL_TABLES", "SCHEMAS", "RetailTables", "load_tables",
           "read_table", "register_views", "csv_scan", "wordlist_scan"]
