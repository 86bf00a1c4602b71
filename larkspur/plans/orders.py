"""Order items: cleaning, leaf deduplication and the per-item measures.

An order item's leaf key is (user_id, pay_dt, barcode, order_id). Restated and repeated rows of a
leaf collapse to the greatest by (load_dt, quantity, price). That collapse is an aggregate on the
whole leaf key, with a partial aggregate before its shuffle: copies of one row collapse where they
are read, and a buyer, day or order holding a large share of all rows is spread over its leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larkspur.operators.aggregates import last_wins
from larkspur.operators.cleaning import blank_to_null, is_present
from larkspur.operators.joins import optional_join

LEAF_KEY = ["user_id", "pay_dt", "barcode", "order_id"]
REQUIRED = ["pay_dt", "user_id", "order_id", "barcode"]
OPTIONAL_IDS = ["show_id", "preview_show_id", "replay_show_id", "coupon_id", "event_id"]
AMOUNTS = ["coupon_discount_amount", "system_discount_amount", "tax_amount", "logistics_amount"]

# Event type names that set the themed-feature and promotion flags.
THEMED_FEATURE = "专题"
PROMOTION = "活动"


def present_items(order_items: DataFrame) -> DataFrame:
    """Rows whose pay_dt, user_id, order_id and barcode are all present."""
    cond = F.col("pay_dt").isNotNull()
    for c in ["user_id", "order_id", "barcode"]:
        cond = cond & is_present(c)
    return order_items.where(cond)


def clean_items(order_items: DataFrame) -> DataFrame:
    """Present rows collapsed to one per leaf key, the greatest by (load_dt, quantity, price)."""
    return last_wins(present_items(order_items), LEAF_KEY, ["load_dt", "quantity", "price"])


def latest_events(promotions: DataFrame) -> DataFrame:
    """One promotion per event_id, the greatest by (create_dt, event_name)."""
    return last_wins(promotions.select("event_id", "type_name", "event_name", "create_dt"),
                     ["event_id"], ["create_dt", "event_name"])


def item_measures(order_items: DataFrame, promotions: DataFrame | None = None, keep: list[str] | None = None) -> DataFrame:
    """Clean leaf items with revenue, base revenue, discount and the coupon and event flags.

    ``keep`` names extra order_items columns to carry along (for example show_id). Without ``promotions`` the event flags are 0.
    """
    items = clean_items(order_items)
    if promotions is None:
        items = items.withColumn("_etype", F.lit(None).cast("string"))
    else:
        events = latest_events(promotions).select(F.col("event_id").alias("_event"), F.col("type_name").alias("_etype"))
        items = optional_join(items.withColumn("_eid", blank_to_null("event_id")), events, "_eid", "_event", "order_id")
    revenue = F.col("quantity") * F.col("price")
    extra = [F.col(c) for c in (keep or [])]
    return items.select(
        "user_id", "pay_dt", "barcode", "order_id", "quantity", "price",
        revenue.alias("revenue"),
        (revenue + F.col("tax_amount") + F.col("logistics_amount")).alias("base_revenue"),
        (F.col("system_discount_amount") + F.col("logistics_amount")).alias("discount_amount"),
        F.when(is_present("coupon_id"), 1).otherwise(0).alias("coupon_cnt"),
        F.when(F.col("_etype") == F.lit(THEMED_FEATURE), 1).otherwise(0).alias("event_ste_cnt"),
        F.when(F.col("_etype") == F.lit(PROMOTION), 1).otherwise(0).alias("event_pe_cnt"),
        *extra,
    )


# Jobs over a folder of shop tables.

def _tables(spark, tables_dir, *names):
    from larkspur.workspace import read_table
    return [read_table(spark, tables_dir, n) for n in names]


def item_measures_job(spark, tables_dir: str) -> DataFrame:
    return item_measures(*_tables(spark, tables_dir, "order_items", "promotions"))


def sum_fields_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.aggregates import sum_fields
    oi, pr, shows = _tables(spark, tables_dir, "order_items", "promotions", "shows")
    items = item_measures(oi, pr, keep=["show_id"]).select(
        "show_id", F.col("quantity").cast("long").alias("quantity"), "revenue", "base_revenue", "discount_amount")
    return sum_fields(items, shows, "show_id", ["quantity", "revenue", "base_revenue", "discount_amount"],
                      count_as="n_items")


def count_distinct_orders_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.aggregates import distinct_counts
    (oi,) = _tables(spark, tables_dir, "order_items")
    return distinct_counts(clean_items(oi), "pay_dt", {"n_orders": "order_id", "n_users": "user_id"})


def sort_limit_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.ordering import top_n
    items = item_measures(*_tables(spark, tables_dir, "order_items", "promotions")).where(F.col("revenue").isNotNull())
    order = [F.col("revenue").desc(), F.col("order_id").asc(), F.col("barcode").asc(), F.col("user_id").asc(),
             F.col("pay_dt").asc()]
    return top_n(items, 10, order).select("rank", "user_id", "pay_dt", "order_id", "barcode", "revenue")


def filter_rows(order_items: DataFrame, warehouse: str, barcode_suffix: str, start: str, end: str) -> DataFrame:
    """Rows of one warehouse, barcode suffix and inclusive pay_dt range with a quantity."""
    return (order_items.where((F.col("warehouse_id") == warehouse)
                              & F.col("barcode").endswith(barcode_suffix)
                              & F.col("pay_dt").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .dropna(subset=["quantity"]))


def filter_rows_job(spark, tables_dir: str) -> DataFrame:
    (oi,) = _tables(spark, tables_dir, "order_items")
    return filter_rows(oi, "WH01", "7", "2016-01-01", "2016-03-31").select("order_id", "barcode", "pay_dt", "quantity")


def project_columns_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.reshape import project_by_position
    (oi,) = _tables(spark, tables_dir, "order_items")
    return project_by_position(
        oi, positions={"id": 2, "dt": 0}, constants={"src": "stg.order_items"},
        groups={"key": ["user_id", "barcode"], "audit": ["load_dt"], "amounts": AMOUNTS})


def assign_surrogate_keys_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.ordering import assign_dense_ids
    (oi,) = _tables(spark, tables_dir, "order_items")
    users = oi.where(is_present("user_id")).groupBy("user_id").agg(
        F.min("pay_dt").alias("_first"))
    old = users.where(F.col("_first") < F.lit("2016-01-01").cast("date")).select("user_id")
    new = users.join(old, "user_id", "left_anti").select("user_id")
    existing = assign_dense_ids(old, ["user_id"], "dw_id", 0)
    m = existing.count()
    fresh = assign_dense_ids(new, ["user_id"], "dw_id", m)
    return (existing.select("user_id", "dw_id", F.lit(False).alias("is_new"))
            .unionByName(fresh.select("user_id", "dw_id", F.lit(True).alias("is_new"))))


def running_count_job(spark, tables_dir: str) -> DataFrame:
    from larkspur.operators.ordering import running_count
    (feeds,) = _tables(spark, tables_dir, "sequenced_feeds")
    return running_count(feeds.select("seq", "k"), "k", "seq", "n_so_far").select("seq", "k", "n_so_far")
