"""Deterministic synthetic retail tables at any size.

Every random choice is a keyed draw (:func:`seeded_uniform`) of the seed, a
purpose label and the row's key, so a table depends only on its parameters:
the same rows come out on any cluster layout, and a key keeps its values when
the table grows. Rows are produced on the executors from ``spark.range``;
nothing is collected except a handful of per-class counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.draws import seeded_uniform, weighted_choice
from emporium.operators.joins import bounded_broadcast
from emporium.sources.entities import STATUSES, TIERS

# Tier mix of generated customers and the weight a tier gets when orders pick
# their customer (Bronze, Silver, Gold, Platinum).
TIER_SHARES = (0.50, 0.30, 0.15, 0.05)
TIER_WEIGHTS = {"Bronze": 1, "Silver": 2, "Gold": 3, "Platinum": 5}

# Order status mix, in the order of STATUSES.
STATUS_SHARES = (0.55, 0.20, 0.10, 0.08, 0.05, 0.02)

# Items per order (1..5) and units per line (1..5).
ITEMS_PER_ORDER_SHARES = (0.15, 0.25, 0.30, 0.20, 0.10)
QUANTITY_SHARES = (0.40, 0.30, 0.15, 0.10, 0.05)

# Regions customers are spread over, uniformly.
REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West", "Northwest")

# Word lists for invented customer names.
FIRST_NAMES = (
    "Ada", "Bram", "Cleo", "Dara", "Emil", "Faye", "Gus", "Hana", "Ivo", "Jun",
    "Kira", "Lev", "Mina", "Nico", "Oona", "Pax", "Quin", "Rhea", "Sami", "Tove",
)
LAST_NAMES = (
    "Alder", "Birch", "Cedar", "Dune", "Ember", "Fjord", "Grove", "Heath", "Isle", "Juniper",
    "Kestrel", "Linden", "Moss", "North", "Oak", "Pine", "Quarry", "Ridge", "Stone", "Thorne",
)

# Buckets that split each tier when parents are numbered, so no single task
# numbers a whole tier.
PARENT_BUCKETS = 1024


def padded_id(prefix: str, i: Column, n: int, min_width: int) -> Column:
    """``prefix`` and ``i`` zero-padded to at least ``min_width`` digits, wide enough for ``n`` ids."""
    width = max(min_width, len(str(max(n - 1, 0))))
    return F.concat(F.lit(prefix), F.lpad(i.cast("string"), width, "0"))


def categorical_draw(keys: DataFrame, key: str, seed: int, values: Sequence, probs: Sequence[float],
                     purpose: str = "category") -> DataFrame:
    """One value per key drawn from ``values`` with ``probs``, from (seed, key) alone."""
    u = seeded_uniform(seed, purpose, F.col(key))
    return keys.select(key, weighted_choice(u, list(values), list(probs)).alias("value"))


def gen_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """``n`` customers: id, invented name and email, tier at 50/30/15/5 %, region."""
    ids = spark.range(0, n)
    cid = padded_id("CUST-", F.col("id"), n, 5)
    first = F.element_at(
        F.array(*[F.lit(x) for x in FIRST_NAMES]),
        (F.floor(seeded_uniform(seed, "first_name", F.col("id")) * len(FIRST_NAMES)) + 1).cast("int"),
    )
    last = F.element_at(
        F.array(*[F.lit(x) for x in LAST_NAMES]),
        (F.floor(seeded_uniform(seed, "last_name", F.col("id")) * len(LAST_NAMES)) + 1).cast("int"),
    )
    region = F.element_at(
        F.array(*[F.lit(x) for x in REGIONS]),
        (F.floor(seeded_uniform(seed, "region", F.col("id")) * len(REGIONS)) + 1).cast("int"),
    )
    tier = weighted_choice(seeded_uniform(seed, "tier", F.col("id")), list(TIERS), list(TIER_SHARES))
    return ids.select(
        cid.alias("customer_id"),
        F.concat_ws(" ", first, last).alias("name"),
        F.lower(F.concat(first, F.lit("."), last, F.col("id").cast("string"), F.lit("@example.com"))).alias("email"),
        tier.alias("membership_level"),
        region.alias("region"),
    )


def weighted_foreign_key(parents: DataFrame, children: DataFrame, child_key: str, seed: int,
                         weights: dict[str, int] = TIER_WEIGHTS) -> DataFrame:
    """Give every child a ``customer_id`` drawn with replacement, weighted by the parent's tier.

    Parents are numbered 0..count-1 within their tier: split into hash buckets,
    numbered within each bucket, and shifted by the sizes of the earlier
    buckets (a table of at most tiers x buckets rows). A child draws a tier with
    probability count x weight / total, then a uniform number within the tier,
    and finds its parent by an equi-join on (tier, number). No global sort, no
    range join, and only the per-tier counts reach the driver.
    """
    tiers = list(weights)
    weighted = parents.select("customer_id", "membership_level").where(F.col("membership_level").isin(tiers))
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(PARENT_BUCKETS)).cast("int")
    staged = weighted.select("customer_id", F.col("membership_level").alias("_tier"), bucket.alias("_bucket"))
    local = F.row_number().over(Window.partitionBy("_tier", "_bucket").orderBy("customer_id")) - 1
    numbered = staged.select("*", local.alias("_local"))
    sizes = staged.groupBy("_tier", "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_tier",
        "_bucket",
        (F.sum("_size").over(Window.partitionBy("_tier").orderBy("_bucket")) - F.col("_size")).alias("_offset"),
    )
    indexed = numbered.join(bounded_broadcast(offsets, len(tiers) * PARENT_BUCKETS), ["_tier", "_bucket"]).select(
        "customer_id", "_tier", (F.col("_offset") + F.col("_local")).alias("_index")
    )
    counts = {r["_tier"]: r["n"] for r in sizes.groupBy("_tier").agg(F.sum("_size").alias("n")).collect()}
    present = [t for t in tiers if counts.get(t, 0) > 0]
    if not present:
        raise ValueError("no parent has a weighted tier")
    masses = [counts[t] * weights[t] for t in present]
    tier_u = seeded_uniform(seed, "parent_tier", F.col(child_key))
    chosen = weighted_choice(tier_u, present, masses)
    size_of = None
    for t in present:
        size_of = (F.when(chosen == t, F.lit(counts[t])) if size_of is None
                   else size_of.when(chosen == t, F.lit(counts[t])))
    pos = F.floor(seeded_uniform(seed, "parent_index", F.col(child_key)) * size_of)
    drawn = children.select("*", chosen.alias("_tier"), pos.cast("long").alias("_index"))
    return drawn.join(indexed, ["_tier", "_index"], "inner").drop("_tier", "_index")


def gen_orders(parents: DataFrame, n: int, seed: int, start: date | str = "2025-03-09", days: int = 365) -> DataFrame:
    """``n`` orders with tier-weighted customers, uniform dates, weighted statuses and item counts."""
    spark = parents.sparkSession
    ids = spark.range(0, n).withColumnRenamed("id", "_i")
    with_parent = weighted_foreign_key(parents, ids, "_i", seed)
    day = F.floor(seeded_uniform(seed, "order_date", F.col("_i")) * days).cast("int")
    return with_parent.select(
        padded_id("ORD-", F.col("_i"), n, 6).alias("order_id"),
        "customer_id",
        F.date_add(F.lit(start).cast("date"), day).alias("order_date"),
        weighted_choice(seeded_uniform(seed, "status", F.col("_i")), list(STATUSES), list(STATUS_SHARES)).alias("status"),
        weighted_choice(
            seeded_uniform(seed, "num_items", F.col("_i")), [1, 2, 3, 4, 5], list(ITEMS_PER_ORDER_SHARES)
        ).cast("int").alias("num_items"),
        F.col("_i").alias("_order_index"),
    )


def gen_line_items(orders: DataFrame, catalog: DataFrame, seed: int) -> DataFrame:
    """Exactly ``num_items`` numbered lines per order, uniform catalog products at list price."""
    products = catalog.select("product_name", "list_price")
    numbered = products.select(
        "product_name", "list_price", (F.row_number().over(Window.orderBy("product_name")) - 1).alias("_p")
    )
    size = catalog.count()
    lines = orders.select("order_id", F.posexplode(F.sequence(F.lit(1), F.col("num_items"))).alias("_pos", "_n"))
    line_id = F.concat(F.col("order_id"), F.lit("-LI-"), F.lpad(F.col("_n").cast("string"), 2, "0"))
    drawn = lines.select(
        line_id.alias("line_item_id"),
        "order_id",
        F.floor(seeded_uniform(seed, "product", line_id) * size).cast("int").alias("_p"),
        weighted_choice(seeded_uniform(seed, "quantity", line_id), [1, 2, 3, 4, 5], list(QUANTITY_SHARES))
        .cast("int")
        .alias("quantity"),
    )
    return drawn.join(bounded_broadcast(numbered), "_p").select(
        "line_item_id", "order_id", "product_name", "quantity", F.col("list_price").cast("double").alias("unit_price")
    )


def attach_order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with ``total_amount``: the sum of quantity x unit price, half-up to 2 places; NULL without lines."""
    line_value = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price").cast("decimal(12,2)")
    totals = items.groupBy("order_id").agg(F.sum(line_value).alias("_total"))
    return orders.join(totals, "order_id", "left").select(
        "order_id", "customer_id", "order_date", "status",
        F.round(F.col("_total"), 2).cast("double").alias("total_amount"),
    )
