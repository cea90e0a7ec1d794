"""Reading raw exports and turning them into typed, validated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.functions import as_long, as_money, clean_text, nonblank, parse_date
from caskflow.sources.layouts import Layout

REASONS = "reasons"


class SchemaError(ValueError):
    """A raw file lacks required headers or rows."""


def scan_raw(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw export.  CSV files are read by header name with every value
    as text, so the cleaning step alone decides types."""
    if fmt == "csv":
        return (spark.read.option("header", True).option("inferSchema", False)
                .option("mode", "PERMISSIVE").csv(path))
    return spark.read.format(fmt).load(path)


def scan_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV export read by header name, every value as text."""
    return scan_raw(spark, path, "csv")


def missing_headers(raw: DataFrame, layout: Layout) -> list[str]:
    present = {c.strip() if layout.trim_headers else c for c in raw.columns}
    return sorted(h for h in layout.headers if h not in present)


def _source_columns(raw: DataFrame, layout: Layout) -> dict[str, str]:
    by_header = {}
    for name in raw.columns:
        by_header.setdefault(name.strip() if layout.trim_headers else name, name)
    missing = missing_headers(raw, layout)
    if missing:
        raise SchemaError(f"{layout.dataset}: missing headers {missing}")
    return {h: by_header[h] for h in layout.headers}


def _typed(col: Column, kind: str, source_type) -> Column:
    if kind == "text":
        return clean_text(col)
    if kind == "long":
        return as_long(col, source_type)
    if kind == "money":
        return as_money(col, source_type)
    return parse_date(col, source_type)


def typed_columns(raw: DataFrame, layout: Layout) -> list[Column]:
    """Typed, renamed, trimmed columns of a raw export in layout order."""
    names = _source_columns(raw, layout)
    types = {f.name: f.dataType for f in raw.schema.fields}
    return [_typed(F.col(f"`{names[f.header]}`"), f.kind, types[names[f.header]]).alias(f.name)
            for f in layout.fields]


def clean(raw: DataFrame, layout: Layout, business_id: int = 1,
          extra: dict[str, Column] | None = None) -> DataFrame:
    """Typed rows of one export in layout order.  ``extra`` adds constant
    columns such as the snapshot name right after the tenant column."""
    head = [F.lit(business_id).cast("long").alias("business_id")] if layout.tenant else []
    head += [value.alias(name) for name, value in (extra or {}).items()]
    return raw.select(*head, *typed_columns(raw, layout))


def with_reasons(typed: DataFrame, layout: Layout) -> DataFrame:
    """Add a ``reasons`` array naming every broken required-field rule."""
    return typed.withColumn(REASONS, reasons(layout))


def rule_checks(layout: Layout) -> list[tuple[str, Column]]:
    """(check name, failing predicate) for each required-field rule."""
    checks = [(f"null:{c}", F.col(c).isNull()) for c in layout.required]
    checks += [(f"blank:{c}", ~nonblank(F.col(c))) for c in layout.nonblank]
    return checks


def reasons(layout: Layout) -> Column:
    flagged = [F.when(pred, F.lit(name)) for name, pred in rule_checks(layout)]
    if not flagged:
        return F.array().cast("array<string>")
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())


def is_valid(layout: Layout) -> Column:
    """True when a typed row passes every required-field rule.  A plain
    conjunction, so the NOT NULL parts are pushed down to the file scan."""
    ok = F.lit(True)
    for _, failing in rule_checks(layout):
        ok = ok & ~failing
    return ok


def valid_rows(typed: DataFrame, layout: Layout) -> DataFrame:
    if REASONS in typed.columns:
        return typed.where(F.size(REASONS) == 0).drop(REASONS)
    return typed.where(is_valid(layout))


def invalid_rows(with_reason: DataFrame) -> DataFrame:
    return with_reason.where(F.size(REASONS) > 0)


def clean_sales(raw: DataFrame, business_id: int = 1) -> DataFrame:
    from caskflow.sources.layouts import SALES
    return clean(raw, SALES, business_id)


def clean_purchases(raw: DataFrame, business_id: int = 1) -> DataFrame:
    from caskflow.sources.layouts import PURCHASES
    return clean(raw, PURCHASES, business_id)


def clean_inventory(raw: DataFrame, snapshot: str, business_id: int = 1) -> DataFrame:
    """One stock count; ``snapshot`` is ``begin`` (opening) or ``end`` (closing)."""
    from caskflow.sources.layouts import BEGIN_INVENTORY, END_INVENTORY
    layout = BEGIN_INVENTORY if snapshot == "begin" else END_INVENTORY
    return clean(raw, layout, business_id, {"snapshot": F.lit(snapshot)})


def clean_purchase_prices(raw: DataFrame) -> DataFrame:
    from caskflow.sources.layouts import PRICE_LIST
    return clean(raw, PRICE_LIST)


def clean_vendor_invoices(raw: DataFrame, business_id: int = 1) -> DataFrame:
    from caskflow.sources.layouts import VENDOR_INVOICES
    return clean(raw, VENDOR_INVOICES, business_id)
