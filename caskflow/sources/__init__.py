"""Raw exports in, typed tables out: layouts, cleaning, validation and storage."""

from caskflow.sources.layouts import (BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST, PURCHASES,
                                      RAW_TABLES, SALES, VENDOR_INVOICES, Layout)
from caskflow.sources.raw import (REASONS, SchemaError, clean, clean_inventory, clean_purchase_prices,
                                  clean_purchases, clean_sales, clean_vendor_invoices, invalid_rows,
                                  is_valid, missing_headers, reasons, rule_checks, scan_raw,
                                  scan_raw_csv, typed_columns, valid_rows, with_reasons)

__all__ = [
    "Layout", "SALES", "PURCHASES", "BEGIN_INVENTORY", "END_INVENTORY", "PRICE_LIST",
    "VENDOR_INVOICES", "RAW_TABLES", "REASONS", "SchemaError", "clean", "invalid_rows",
    "missing_headers", "reasons", "scan_raw_csv", "clean_sales", "clean_purchases",
    "clean_inventory", "clean_purchase_prices", "clean_vendor_invoices", "is_valid", "with_reasons", "rule_checks", "scan_raw", "typed_columns", "valid_rows",
    
]
