"""Declared record contracts of the lake's inputs.

Jobs read drops with these schemas instead of trusting a file's own footer,
so an extra column is dropped and a missing one reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import types as T

ORDER_ITEM = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("discount_pct", T.DoubleType()),
    ]
)

ADDRESS = T.StructType(
    [
        T.StructField("street", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

RAW_ORDER = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("items", T.ArrayType(ORDER_ITEM)),
        T.StructField("subtotal", T.DoubleType()),
        T.StructField("tax", T.DoubleType()),
        T.StructField("shipping_cost", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("shipping_address", ADDRESS),
        T.StructField("payment_method", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("drop_date", T.DateType()),
    ]
)

RAW_ORDER_COLUMNS = [f.name for f in RAW_ORDER.fields]

# Columns transform_orders adds after the raw ones, in output order.
DERIVED_ORDER = T.StructType(
    [
        T.StructField("order_timestamp", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("order_total", T.DoubleType()),
        T.StructField("is_valid_amount", T.BooleanType()),
        T.StructField("order_category", T.StringType()),
        T.StructField("customer_id_clean", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
        T.StructField("data_quality_score", T.DoubleType()),
    ]
)

SCORED_ORDER = T.StructType(RAW_ORDER.fields + DERIVED_ORDER.fields)
SCORED_ORDER_COLUMNS = [f.name for f in SCORED_ORDER.fields]

CUSTOMER = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("date_of_birth", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("registration_date", T.StringType()),
        T.StructField("customer_tier", T.StringType()),
        T.StructField("marketing_opt_in", T.BooleanType()),
        T.StructField("preferred_language", T.StringType()),
        T.StructField("preferred_currency", T.StringType()),
    ]
)

CUSTOMER_COLUMNS = [f.name for f in CUSTOMER.fields]

PRODUCT = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("cost", T.DoubleType()),
        T.StructField("stock_quantity", T.LongType()),
        T.StructField("weight_kg", T.DoubleType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

CLICK_EVENT = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("session_duration_sec", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CLICK_COLUMNS = [f.name for f in CLICK_EVENT.fields]

ORDER_UPDATE = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

INVENTORY_CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("delta", T.LongType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

# Enum values of the order record contract.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "returned"]
PAYMENT_METHODS = ["credit_card", "debit_card", "paypal", "bank_transfer", "crypto"]

# Enum values of the customer record contract.
GENDERS = ["male", "female", "other", "prefer_not_to_say"]
CUSTOMER_TIERS = ["bronze", "silver", "gold", "platinum"]

# Required (non-nullable) fields of the two contracts.
ORDER_REQUIRED = [
    "order_id", "order_date", "order_status", "items", "subtotal", "tax",
    "shipping_cost", "discount", "shipping_address", "payment_method", "source",
]
ORDER_ITEM_REQUIRED = ["product_id", "product_name", "category", "quantity", "unit_price"]
CUSTOMER_REQUIRED = ["customer_id", "email", "first_name", "last_name", "registration_date"]

# Defaults of the customer record contract.
CUSTOMER_DEFAULTS = {
    "customer_tier": "bronze",
    "marketing_opt_in": False,
    "preferred_language": "en",
    "preferred_currency": "USD",
}
# Defaults of the order record contract.
ORDER_DEFAULTS = {"discount": 0.0}
ORDER_ITEM_DEFAULTS = {"discount_pct": 0.0}
