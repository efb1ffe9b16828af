"""Readers and writers for customer exports, sales facts and lookup files."""

from clientlens.sources.lookups import Lookups
from clientlens.sources.tables import (
    load_customer_records,
    load_sales_facts,
    read_customer_records,
    read_lookup_files,
    read_sales_facts,
    table_path,
)

__all__ = [
    "Lookups",
    "load_customer_records",
    "load_sales_facts",
    "read_customer_records",
    "read_lookup_files",
    "read_sales_facts",
    "table_path",
]
