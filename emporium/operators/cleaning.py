"""Silver layer: validate and normalise bronze rows.

Each cleaner is a pure projection and filter, so it runs the same way on a
batch DataFrame and on a stream; it keeps ``_line_number`` (the landed line's
position, used to order versions) and any ``carry`` columns beside its
published columns; nothing is deduplicated (repeats stay, the SCD
layer resolves versions). Rows that fail are not lost: :func:`rejection_reason`
names the first rule a bronze row breaks, for the quarantine table.

Money arrives as JSON numbers (bronze DOUBLE) and is cast to DECIMAL with
half-away-from-zero rounding on the number's shortest decimal text, so 49.995
becomes 50.00 and 0.004 becomes 0.00. A value too large for the target decimal
(1e11 for DECIMAL(12,2)) does not fail the query; the row is dropped instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.functions.calendar import calendar_parts
from emporium.sources.entities import (
    CUSTOMERS,
    LINE_ITEMS,
    ORDERS,
    TIER_RANK,
    TIERS,
    VALUE_TIER_BOUNDS,
    VALUE_TIER_TOP,
    Entity,
)
from emporium.sources.json_lines import is_corrupt

SILVER_CUSTOMER_COLUMNS = [
    "customer_id", "name", "email", "membership_level", "region", "membership_tier_rank",
    "_ingested_at", "_source_file",
]
SILVER_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "total_amount", "status", "order_year", "order_quarter",
    "order_month", "order_day_of_week", "order_value_tier", "_ingested_at", "_source_file",
]
SILVER_LINE_ITEM_COLUMNS = [
    "line_item_id", "order_id", "product_name", "quantity", "unit_price", "line_total",
    "_ingested_at", "_source_file",
]
SILVER_COLUMNS = {
    "customers": SILVER_CUSTOMER_COLUMNS,
    "orders": SILVER_ORDER_COLUMNS,
    "line_items": SILVER_LINE_ITEM_COLUMNS,
}

# Kept beside the published columns: a landed line's position in its file,
# needed to order two versions of one key delivered in the same file.
LINE_POSITION = "_line_number"


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and other blanks stay)."""
    return F.trim(c)


def tier_rank(level: Column) -> Column:
    expr = None
    for tier, rank in TIER_RANK.items():
        cond = level == F.lit(tier)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(0)).cast("int")


def value_tier(amount: Column) -> Column:
    expr = None
    for bound, label in VALUE_TIER_BOUNDS:
        cond = amount < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(VALUE_TIER_TOP))


def _valid_conditions(entity: Entity) -> tuple[Column, Column]:
    """(required columns all non-NULL, other silver rules hold) for a bronze row."""
    present = None
    for col in entity.required:
        cond = F.col(col).isNotNull()
        present = cond if present is None else present & cond
    if entity is CUSTOMERS:
        rules = F.col("membership_level").isin(list(TIERS))
    elif entity is ORDERS:
        amount = F.col("total_amount")
        rules = (amount > 0) & amount.try_cast("decimal(12,2)").isNotNull()
    elif entity is LINE_ITEMS:
        price = F.col("unit_price")
        rules = (F.col("quantity") > 0) & (price > 0) & price.try_cast("decimal(10,2)").isNotNull()
    else:
        raise ValueError(entity.name)
    return present, F.coalesce(rules, F.lit(False))


def is_valid(entity: Entity) -> Column:
    """True for bronze rows that reach silver."""
    present, rules = _valid_conditions(entity)
    return F.col("_rescued_data").isNull() & present & rules


def rejection_reason(entity: Entity) -> Column:
    """First silver rule a bronze row breaks: corrupt, rescued, missing or invalid; NULL if none."""
    present, rules = _valid_conditions(entity)
    rescued = F.col("_rescued_data")
    return (
        F.when(rescued.isNotNull() & is_corrupt(rescued), F.lit("corrupt"))
        .when(rescued.isNotNull(), F.lit("rescued"))
        .when(~present, F.lit("missing"))
        .when(~rules, F.lit("invalid"))
    )


def clean_customers(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """silver_customers: valid rows, trimmed name and email, lower-case email, tier rank."""
    out = bronze.where(is_valid(CUSTOMERS)).select(
        "customer_id",
        trim_spaces(F.col("name")).alias("name"),
        F.lower(trim_spaces(F.col("email"))).alias("email"),
        "membership_level",
        "region",
        tier_rank(F.col("membership_level")).alias("membership_tier_rank"),
        "_ingested_at",
        "_source_file",
        LINE_POSITION,
        *carry,
    )
    return out


def clean_orders(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """silver_orders: valid rows, DECIMAL(12,2) amount, calendar parts, value tier."""
    amount = F.col("total_amount").try_cast("decimal(12,2)")
    parts = calendar_parts(F.col("order_date"))
    staged = bronze.where(is_valid(ORDERS)).select(
        "order_id", "customer_id", "order_date", amount.alias("total_amount"), "status",
        "_ingested_at", "_source_file", LINE_POSITION, *carry,
    )
    out = staged.select(
        "order_id",
        "customer_id",
        "order_date",
        "total_amount",
        "status",
        *[c.cast("int").alias(n) for n, c in parts.items()],
        value_tier(F.col("total_amount")).alias("order_value_tier"),
        "_ingested_at",
        "_source_file",
        LINE_POSITION,
        *carry,
    )
    return out


def clean_line_items(bronze: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """silver_line_items: valid rows, trimmed product, DECIMAL(10,2) price, exact line total."""
    price = F.col("unit_price").try_cast("decimal(10,2)")
    staged = bronze.where(is_valid(LINE_ITEMS)).select(
        "line_item_id", "order_id", trim_spaces(F.col("product_name")).alias("product_name"),
        F.col("quantity").cast("int").alias("quantity"), price.alias("unit_price"),
        "_ingested_at", "_source_file", LINE_POSITION, *carry,
    )
    return staged.select(
        "line_item_id",
        "order_id",
        "product_name",
        "quantity",
        "unit_price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(22,2)").alias("line_total"),
        "_ingested_at",
        "_source_file",
        LINE_POSITION,
        *carry,
    )


CLEANERS = {
    "customers": clean_customers,
    "orders": clean_orders,
    "line_items": clean_line_items,
}
