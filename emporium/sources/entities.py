"""The three raw entities of the warehouse and what their JSON lines declare."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Entity:
    """One raw entity: its feed, declared JSON fields, key and storage layout.

    ``declared`` pairs each declared JSON field with its kind: ``string`` takes
    JSON strings only, ``date`` a ``YYYY-MM-DD`` string naming a real date,
    ``double`` any JSON number, ``int`` a JSON integer within INT range.
    """

    name: str
    feed_table: str
    key: str
    declared: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    bronze_cluster: tuple[str, ...]
    silver_cluster: tuple[str, ...]

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.declared]


CUSTOMERS = Entity(
    name="customers",
    feed_table="customer_feed",
    key="customer_id",
    declared=(
        ("customer_id", "string"),
        ("name", "string"),
        ("email", "string"),
        ("membership_level", "string"),
        ("region", "string"),
    ),
    required=("customer_id", "email", "region"),
    bronze_cluster=("customer_id",),
    silver_cluster=("customer_id",),
)

ORDERS = Entity(
    name="orders",
    feed_table="order_feed",
    key="order_id",
    declared=(
        ("order_id", "string"),
        ("customer_id", "string"),
        ("order_date", "date"),
        ("total_amount", "double"),
        ("status", "string"),
    ),
    required=("order_id", "customer_id", "order_date", "status"),
    bronze_cluster=("order_date",),
    silver_cluster=("order_date", "status"),
)

LINE_ITEMS = Entity(
    name="line_items",
    feed_table="line_item_feed",
    key="line_item_id",
    declared=(
        ("line_item_id", "string"),
        ("order_id", "string"),
        ("product_name", "string"),
        ("quantity", "int"),
        ("unit_price", "double"),
    ),
    required=("line_item_id", "order_id", "product_name"),
    bronze_cluster=("order_id",),
    silver_cluster=("order_id",),
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (CUSTOMERS, ORDERS, LINE_ITEMS)}

# Membership tiers in rank order (rank = position + 1).
TIERS = ("Bronze", "Silver", "Gold", "Platinum")
TIER_RANK = {t: i + 1 for i, t in enumerate(TIERS)}

# Order statuses, in the order the reports list them.
STATUSES = ("Delivered", "Shipped", "Processing", "Pending", "Cancelled", "Returned")

# Revenue buckets of the daily summary.
REALIZED_STATUSES = ("Delivered",)
AT_RISK_STATUSES = ("Cancelled", "Returned")
PIPELINE_STATUSES = ("Shipped", "Processing", "Pending")

# Order value tiers: exclusive upper bounds, then the open-ended top tier.
VALUE_TIER_BOUNDS = ((50, "micro"), (250, "small"), (1000, "medium"))
VALUE_TIER_TOP = "large"

# Bronze ingest metadata columns, in output order.
METADATA_COLUMNS = ("_ingested_at", "_source_file", "_file_modified_at", "_file_size_bytes")
