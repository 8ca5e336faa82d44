"""Readers and writers for the sales tables."""

from basketry.sources.tables import (
    read_invoice_lines,
    read_scenarios,
    read_stage,
    read_stock_on_hand,
    read_table,
    read_transactions,
    read_upload_files,
    write_stage,
)

__all__ = [
    "read_invoice_lines",
    "read_scenarios",
    "read_stage",
    "read_stock_on_hand",
    "read_table",
    "read_transactions",
    "read_upload_files",
    "write_stage",
]
