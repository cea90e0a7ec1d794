"""Raw file layouts: header names, typed column names, required fields.

Header names are the contract of the raw exports; columns may come in any
order and extra columns are ignored."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Field:
    header: str
    name: str
    kind: str  # text, long, money or date


@dataclass(frozen=True)
class Layout:
    dataset: str
    fields: tuple[Field, ...]
    required: tuple[str, ...] = ()
    nonblank: tuple[str, ...] = ()
    tenant: bool = True
    trim_headers: bool = False

    @property
    def headers(self) -> list[str]:
        return [f.header for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def date_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.kind == "date"]


def _fields(*spec: tuple[str, str, str]) -> tuple[Field, ...]:
    return tuple(Field(h, n, k) for h, n, k in spec)


SALES = Layout(
    "sales",
    _fields(("InventoryId", "inventory_id", "text"), ("Store", "store_number", "long"),
            ("Brand", "brand", "long"), ("Description", "description", "text"),
            ("Size", "size", "text"), ("SalesQuantity", "sales_quantity", "long"),
            ("SalesDollars", "sales_dollars", "money"), ("SalesPrice", "sales_price", "money"),
            ("SalesDate", "sales_date", "date"), ("Volume", "volume", "text"),
            ("Classification", "classification", "text"), ("ExciseTax", "excise_tax", "money"),
            ("VendorNo", "vendor_number", "long"), ("VendorName", "vendor_name", "text")),
    required=("inventory_id", "store_number", "brand", "sales_quantity", "sales_dollars",
              "sales_price", "sales_date", "vendor_number"),
    nonblank=("inventory_id",),
)

PURCHASES = Layout(
    "purchases",
    _fields(("InventoryId", "inventory_id", "text"), ("Store", "store_number", "long"),
            ("Brand", "brand", "long"), ("Description", "description", "text"),
            ("Size", "size", "text"), ("VendorNumber", "vendor_number", "long"),
            ("VendorName", "vendor_name", "text"), ("PONumber", "po_number", "long"),
            ("PODate", "po_date", "date"), ("ReceivingDate", "receiving_date", "date"),
            ("InvoiceDate", "invoice_date", "date"), ("PayDate", "pay_date", "date"),
            ("PurchasePrice", "purchase_price", "money"), ("Quantity", "quantity", "long"),
            ("Dollars", "dollars", "money"), ("Classification", "classification", "text")),
    required=("inventory_id", "store_number", "brand", "vendor_number", "vendor_name",
              "po_number", "po_date", "receiving_date", "invoice_date", "pay_date",
              "purchase_price", "quantity", "dollars", "classification"),
    nonblank=("inventory_id",),
    trim_headers=True,
)


def _stock(dataset: str, date_header: str) -> Layout:
    return Layout(
        dataset,
        _fields(("InventoryId", "inventory_id", "text"), ("Store", "store_number", "long"),
                ("City", "city", "text"), ("Brand", "brand", "long"),
                ("Description", "description", "text"), ("Size", "size", "text"),
                ("onHand", "on_hand", "long"), ("Price", "price", "money"),
                (date_header, "snapshot_date", "date")),
        required=("inventory_id", "store_number", "brand", "description", "on_hand", "price",
                  "snapshot_date"),
        nonblank=("inventory_id",),
    )


BEGIN_INVENTORY = _stock("begin_inventory", "startDate")
END_INVENTORY = _stock("end_inventory", "endDate")

PRICE_LIST = Layout(
    "purchase_prices",
    _fields(("Brand", "brand", "long"), ("Description", "description", "text"),
            ("Price", "price", "money"), ("Size", "size", "text"), ("Volume", "volume", "text"),
            ("Classification", "classification", "text"),
            ("PurchasePrice", "purchase_price", "money"),
            ("VendorNumber", "vendor_number", "long"), ("VendorName", "vendor_name", "text")),
    tenant=False,
)

VENDOR_INVOICES = Layout(
    "vendor_invoices",
    _fields(("VendorNumber", "vendor_number", "long"), ("VendorName", "vendor_name", "text"),
            ("InvoiceDate", "invoice_date", "date"), ("PONumber", "po_number", "long"),
            ("PODate", "po_date", "date"), ("PayDate", "pay_date", "date"),
            ("Quantity", "quantity", "long"), ("Dollars", "dollars", "money"),
            ("Freight", "freight", "money"), ("Approval", "approval", "text")),
    required=("po_number",),
)

# Raw table name of each export, and the layout it is checked against.
RAW_TABLES = {
    "pos_sales": SALES,
    "purchase_lines": PURCHASES,
    "vendor_invoice": VENDOR_INVOICES,
    "opening_stock": BEGIN_INVENTORY,
    "closing_stock": END_INVENTORY,
    "price_list": PRICE_LIST,
    "sales_upload": SALES,
}
