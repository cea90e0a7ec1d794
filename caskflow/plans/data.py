"""Loaded tables of one tenant, derived lazily from a folder of raw exports.

Each property is the table a load job would store in quarantine mode: the
typed rows that pass every required-field rule.  Nothing is computed until a
report asks for it, and a report reads only the columns it needs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.operators import materialize
from caskflow.sources import (BEGIN_INVENTORY, END_INVENTORY, PRICE_LIST, PURCHASES, SALES,
                              VENDOR_INVOICES, clean, scan_raw, valid_rows, with_reasons)
from caskflow.sources.layouts import Layout


class RetailData:
    def __init__(self, spark: SparkSession, raw_dir: str, business_id: int = 1,
                 fmt: str = "parquet"):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self.business_id = business_id
        self.fmt = fmt

    def raw(self, name: str) -> DataFrame:
        suffix = f".{self.fmt}" if self.fmt in ("parquet", "csv") else ""
        return scan_raw(self.spark, f"{self.raw_dir}/{name}{suffix}", self.fmt)

    def cleaned(self, name: str, layout: Layout, extra=None) -> DataFrame:
        return clean(self.raw(name), layout, self.business_id, extra)

    def clean_once(self) -> "RetailData":
        """Store the cleaned tables behind the marts, for jobs that read them many times."""
        for name in ("sales", "purchases", "begin_inventory", "end_inventory", "price_list"):
            self.__dict__[name] = materialize(getattr(self, name))
        return self

    @cached_property
    def sales(self) -> DataFrame:
        return valid_rows(self.cleaned("pos_sales", SALES), SALES)

    @cached_property
    def purchases(self) -> DataFrame:
        return valid_rows(self.cleaned("purchase_lines", PURCHASES), PURCHASES)

    @cached_property
    def begin_inventory(self) -> DataFrame:
        return valid_rows(self.cleaned("opening_stock", BEGIN_INVENTORY,
                                       {"snapshot": F.lit("begin")}), BEGIN_INVENTORY)

    @cached_property
    def end_inventory(self) -> DataFrame:
        return valid_rows(self.cleaned("closing_stock", END_INVENTORY,
                                       {"snapshot": F.lit("end")}), END_INVENTORY)

    @cached_property
    def price_list(self) -> DataFrame:
        return self.cleaned("price_list", PRICE_LIST)

    @cached_property
    def vendor_invoices(self) -> DataFrame:
        from caskflow.plans.loads import accepted_invoices
        return accepted_invoices(self.cleaned("vendor_invoice", VENDOR_INVOICES))

    @cached_property
    def products(self) -> DataFrame:
        from caskflow.plans.masters import product_master
        return product_master(self.price_list, self.business_id)

    @cached_property
    def stores(self) -> DataFrame:
        from caskflow.plans.masters import store_master
        return store_master(self.begin_inventory, self.end_inventory, self.business_id)

    @cached_property
    def vendors(self) -> DataFrame:
        from caskflow.plans.masters import vendor_master
        return vendor_master(self.purchases, self.vendor_invoices, self.price_list,
                             self.business_id)


class StoredRetailData(RetailData):
    """The same tables read from a table store written by the load jobs, so a
    day of reports reads the cleaned Parquet of one tenant (its folder alone)
    instead of re-cleaning the raw exports for every report."""

    def __init__(self, store, business_id: int = 1):
        super().__init__(store.spark, store.root, business_id)
        self.store = store

    def _table(self, name: str, columns: list[str]) -> DataFrame:
        return self.store.read(name, business_id=self.business_id).select(*columns)

    @cached_property
    def sales(self) -> DataFrame:
        return self._table("sales", ["business_id", *SALES.columns])

    @cached_property
    def purchases(self) -> DataFrame:
        return self._table("purchases", ["business_id", *PURCHASES.columns])

    @cached_property
    def begin_inventory(self) -> DataFrame:
        return self._table("begin_inventory", ["business_id", "snapshot", *BEGIN_INVENTORY.columns])

    @cached_property
    def end_inventory(self) -> DataFrame:
        return self._table("end_inventory", ["business_id", "snapshot", *END_INVENTORY.columns])

    @cached_property
    def price_list(self) -> DataFrame:
        return self.store.read("purchase_prices").select(*PRICE_LIST.columns)

    @cached_property
    def vendor_invoices(self) -> DataFrame:
        return self._table("vendor_invoices", ["business_id", *VENDOR_INVOICES.columns])
