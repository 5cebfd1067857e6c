"""Bringing raw orders into line with the order record contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecart.schemas import (
    ADDRESS,
    ORDER_DEFAULTS,
    ORDER_ITEM,
    ORDER_ITEM_DEFAULTS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)

REQUIRED = [
    "order_id", "order_date", "order_status", "items", "subtotal", "tax", "shipping_cost", "shipping_address",
    "payment_method", "source",
]
ALLOWED = {"order_status": ORDER_STATUSES, "payment_method": PAYMENT_METHODS}


def _filled(line: Column) -> Column:
    """An order line with the contract's defaults; a missing line stays missing."""
    fields = [
        (F.coalesce(line[f.name], F.lit(ORDER_ITEM_DEFAULTS[f.name])) if f.name in ORDER_ITEM_DEFAULTS else line[f.name]).alias(f.name)
        for f in ORDER_ITEM.fields
    ]
    return F.when(line.isNotNull(), F.struct(*fields))


def with_defaults(orders: DataFrame) -> DataFrame:
    """Fill the contract's defaults into orders and their lines."""
    filled = {c: F.coalesce(F.col(c), F.lit(v)) for c, v in ORDER_DEFAULTS.items()}
    return orders.withColumns(filled | {"items": F.transform("items", _filled)})


def broken_fields() -> Column:
    """Names of the fields that break the contract, in its order; lines and address give ``parent.field``."""
    def named(broken: Column, name: str) -> Column:
        return F.when(broken, F.lit(name))

    def lines_without(field: str) -> Column:
        # A missing line is named as such, not by its fields.
        return F.exists("items", lambda line: line.isNotNull() & line[field].isNull())

    found = []
    for name in REQUIRED:
        broken = F.col(name).isNull()
        if name in ALLOWED:
            broken = broken | ~F.col(name).isin(ALLOWED[name])
        found.append(named(broken, name))
        if name == "items":
            found.append(named(F.exists("items", lambda line: line.isNull()), "items.element"))
            found += [named(lines_without(f.name), f"items.{f.name}") for f in ORDER_ITEM.fields]
        if name == "shipping_address":
            found += [
                named(F.col(name).isNotNull() & F.col(name)[f.name].isNull(), f"{name}.{f.name}") for f in ADDRESS.fields
            ]
    return F.array_compact(F.array(*found))


def conform_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split orders into conforming ones, with defaults filled in, and the rest as delivered.

    The rest carry ``broken_fields``.  Both together are as many rows as came in.
    """
    checked = with_defaults(orders.withColumn("delivered", F.struct(*orders.columns))).withColumn("broken_fields", broken_fields())
    fine = F.size("broken_fields") == 0
    return checked.where(fine).select(*orders.columns), checked.where(~fine).select("delivered.*", "broken_fields")
