"""Formula, text, date and JSON calculations applied to the shop's tables."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions import dates, formulas as fx, json as js, strings as st
from larkspur.workspace import read_table, work_dir


def formula_arithmetic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    oi = read_table(spark, tables_dir, "order_items")
    q, p, t, g = F.col("quantity"), F.col("price"), F.col("tax_amount"), F.col("logistics_amount")
    return oi.select("order_id", (p * q).cast("double").alias("a"), fx.power(t, F.lit(2)).alias("b"),
                     fx.floor_mod(q, F.lit(3)).cast("int").alias("m"), fx.total(p, t, g).alias("s"),
                     fx.product(q, p, g).cast("double").alias("r"), fx.divide(t, g).alias("d"))


def formula_logic_bits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    ev = read_table(spark, tables_dir, "change_events")
    x, y = F.col("seq").cast("long"), F.col("table_id").cast("long")
    eq, lt = (y == 101), (x < 1000)
    return ev.select("seq", eq.alias("eq"), lt.alias("lt"), (eq & lt).alias("both"), (eq | lt).alias("either"),
                     (~(eq | lt)).alias("neither"), x.bitwiseAND(F.lit(255)).alias("band"),
                     x.bitwiseOR(F.lit(1)).alias("bor"), x.bitwiseXOR(y).alias("bxor"),
                     F.bitwise_not(x).alias("bnot"), F.shiftleft(x, 3).alias("shl"),
                     F.shiftright(x, 2).alias("shr"), F.shiftrightunsigned(x, 2).alias("ushr"))


def formula_math_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_table(spark, tables_dir, "sequenced_feeds").where(F.col("amount").isNotNull())
    y = F.col("amount").cast("double")
    x = y / F.lit(100.0)
    half = x - F.lit(0.5)
    return feeds.select(
        "seq", F.abs(half).alias("abs_"), F.signum(half).alias("sgn"), F.sqrt(x).alias("sq"), F.exp(x).alias("ex"),
        fx.ln(x).alias("ln_"), fx.root(F.lit(3), y).alias("rt"), F.sin(x).alias("sin_"), F.cos(x).alias("cos_"),
        F.tan(x).alias("tan_"), F.asin(x).alias("asin_"), F.acos(x).alias("acos_"), F.atan(x).alias("atan_"),
        F.atan2(x, y).alias("at2"), F.sinh(x).alias("sinh_"), F.cosh(x).alias("cosh_"), F.tanh(x).alias("tanh_"),
        fx.sec(x).alias("sec_"), fx.csc(x).alias("csc_"), fx.cot(x).alias("cot_"), fx.asec(y).alias("asec_"),
        fx.acsc(y).alias("acsc_"), fx.acot(y).alias("acot_"), fx.constant_sum().alias("k"),
        F.rand().alias("r"))


def random_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_table(spark, tables_dir, "sequenced_feeds")
    return feeds.select("seq", fx.seeded_rand(42, "seq").alias("r"), fx.seeded_rand(42, "seq").alias("r_again"),
                        fx.seeded_rand(43, "seq").alias("r_other"), fx.rand_int(F.lit(100)).alias("n"))


def formula_integer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = read_table(spark, tables_dir, "sequenced_feeds")
    a = F.col("amount").cast("long")
    return feeds.select("seq", fx.gcd(a, F.lit(36)).alias("g"), fx.lcm(a, F.lit(36)).alias("l"),
                        fx.fact(fx.floor_mod(a, F.lit(21))).alias("f"))


def string_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    logs = read_table(spark, tables_dir, "reading_logs")
    line = F.col("line")
    stamp, _ = st.head_split(line, r"\|")
    level = st.field(line, r"\|", 2)
    return logs.select(
        "offset", stamp.alias("stamp"), level.alias("level"), st.field_count(line, r"\|").cast("int").alias("n_fields"),
        F.substring(line, 1, 10).alias("day"), st.trailing_number(line, "reader-").alias("reader_no"),
        st.mask_digits_after(line, "userId=").alias("masked"), F.concat_ws("/", stamp, level).alias("joined"),
        F.format_string("%s#%012d", F.coalesce(level, F.lit("NONE")), F.col("offset")).alias("tag"))


def date_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    oi = read_table(spark, tables_dir, "order_items")
    ymd = F.date_format("pay_dt", "yyyyMMdd")
    lag = F.datediff("load_dt", "pay_dt")
    ms = dates.epoch_millis_of_day(F.col("pay_dt"))
    return oi.select("order_id", ymd.alias("pay_ymd"), F.to_date(ymd, "yyyyMMdd").alias("parsed"),
                     F.date_add("pay_dt", 30).alias("due_dt"), lag.cast("int").alias("lag_days"),
                     F.date_add(F.lit("2016-01-01").cast("date"), lag).alias("shifted_end"),
                     dates.day_stamp(F.col("pay_dt")).alias("dw_ts"), ms.alias("pay_ms"),
                     dates.date_at_offset(ms).alias("local_dt"))


# Hourly reader log files, named from the time of their hour.
READER_LOG_TEMPLATE = "reader_readtime_{year}{month}{day}{hour}.log"


def show_spans(shows: DataFrame) -> DataFrame:
    """Per show: earliest begin_ts and latest end_ts over rows whose end is set and not early."""
    ok = shows.where(F.col("end_ts").isNotNull() & (F.col("end_ts") >= F.col("begin_ts")))
    return ok.groupBy("show_id").agg(F.min("begin_ts").alias("b"), F.max("end_ts").alias("e"))


def date_ranges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spans = show_spans(read_table(spark, tables_dir, "shows"))
    d0, d1 = F.to_date("b"), F.to_date("e")
    days = spans.select("show_id", F.lit("days").alias("kind"),
                        F.posexplode(dates.days_between(d0, d1)).alias("_i", "_d")).select(
        "show_id", "kind", (F.col("_i") + 1).cast("int").alias("n"), F.col("_d").alias("start_dt"),
        F.col("_d").alias("end_dt"), F.lit(None).cast("string").alias("name"))
    chunk = spans.select("show_id", F.lit("chunks").alias("kind"),
                         F.posexplode(dates.chunks(d0, d1, 30)).alias("_i", "_c")).select(
        "show_id", "kind", (F.col("_i") + 1).cast("int").alias("n"), F.col("_c.start_dt").alias("start_dt"),
        F.col("_c.end_dt").alias("end_dt"), F.lit(None).cast("string").alias("name"))
    files = spans.select("show_id", F.lit("files").alias("kind"),
                         F.posexplode(dates.hours_before(F.col("b"), F.col("e"))).alias("_i", "_h")).select(
        "show_id", "kind", (F.col("_i") + 1).cast("int").alias("n"), F.to_date("_h").alias("start_dt"),
        F.to_date("_h").alias("end_dt"), dates.fill_time_template(READER_LOG_TEMPLATE, F.col("_h")).alias("name"))
    return days.unionByName(chunk).unionByName(files)


def json_functions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    mm = read_table(spark, tables_dir, "monitor_messages")
    v = F.col("value")
    inner = js.json_field(v, "$.message")
    event = js.json_field(inner, "$.message")
    logger = js.json_field(inner, "$.logger_name")
    app = js.json_field(event, "$.basicInfo.appID")
    return mm.select("offset", js.json_field(v, "$.host").alias("host"), js.json_field(v, "$.payload").alias("payload"),
                     logger.alias("logger"), app.alias("app_id"),
                     js.compact_json(logger.alias("logger"), app.alias("app_id")).alias("printed"))


# Derived discount flags and net amount of the order table, as formulas.
ORDER_FORMULAS = {
    "is_coupon_discount": "_coupon == 0",
    "is_system_discount": "_system == 0",
    "is_discount": "is_coupon_discount OR is_system_discount",
    "net": "quantity * price - _system - _coupon",
}

# Column spec of the order table for the formulas: (name, source column, visible).
ORDER_COLUMN_SPEC = [
    ("order_id", "order_id", True), ("barcode", "barcode", True), ("pay_dt", "pay_dt", True),
    ("_coupon", "coupon_discount_amount", False), ("_system", "system_discount_amount", False),
    ("quantity", "quantity", False), ("price", "price", False),
]


def derive_formula_columns(source: DataFrame, target_path: str, column_spec: Sequence[tuple[str, str, bool]],
                           formulas: Mapping[str, str], partition: str = "pay_dt") -> DataFrame:
    """Apply formulas to a raw table and write every row back to its original partition.

    References are checked before anything runs: cycles raise ``ValueError`` and unknown names
    raise while the plan is analysed. Partitions present in the input are replaced.
    """
    cols = source.select(*[F.col(src).alias(name) for name, src, _ in column_spec])
    hidden = [name for name, _, visible in column_spec if not visible]
    derived = fx.derive_columns(cols, formulas, hidden)
    from larkspur.sources.files import write_by_partition
    write_by_partition(derived, target_path, [partition])
    back = source.sparkSession.read.schema(derived.schema).parquet(target_path)
    return back.select(*derived.columns)


def derive_formula_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    target = os.path.join(work_dir(spark, "order-formulas"), "order_formulas")
    return derive_formula_columns(read_table(spark, tables_dir, "order_items"), target, ORDER_COLUMN_SPEC,
                                  ORDER_FORMULAS)


HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_raw_table(df: DataFrame, spec: Sequence[tuple[str, int]], target_path: str) -> DataFrame:
    """Partition a table by ``(name, column index)`` pairs, prepend the path text, and write it
    with one folder per partition value, replacing only the partitions written."""
    values = []
    for name, idx in spec:
        c = F.col(df.columns[idx])
        text = F.date_format(c, "yyyy-MM-dd") if dict(df.dtypes)[df.columns[idx]] == "date" else c.cast("string")
        values.append((name, F.coalesce(text, F.lit(HIVE_DEFAULT_PARTITION))))
    path = F.concat_ws("/", *[F.concat(F.lit(f"{n}="), v) for n, v in values])
    out = df.select(path.alias("prt_path"), *df.columns, *[v.alias(n) for n, v in values])
    names = [n for n, _ in spec]
    from larkspur.sources.files import write_by_partition
    write_by_partition(out, target_path, names)
    back = df.sparkSession.read.schema(out.schema).parquet(target_path)
    return back.drop(*names)


def partition_raw_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    oi = read_table(spark, tables_dir, "order_items").select(
        "pay_dt", "user_id", "order_id", "barcode", "quantity", "price", "warehouse_id")
    target = os.path.join(work_dir(spark, "partitioned-orders"), "order_items")
    return partition_raw_table(oi, [("p_dt", 0), ("p_wh", 6)], target)


def render_chart_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.operators.reshape import aligned_series
    feeds = read_table(spark, tables_dir, "sequenced_feeds")
    long = feeds.groupBy(F.date_format("ts", "yyyy-MM-dd").alias("x"), F.col("k").alias("series")) \
        .agg(F.sum("amount").alias("y"))
    return aligned_series(long, "x", "series", "y")


def rows_to_cells_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.operators.reshape import rows_to_cells
    shows = read_table(spark, tables_dir, "shows")
    stamp = "yyyy-MM-dd HH:mm:ss"
    return rows_to_cells(shows, "show_id", {"cf1": ["show_name", "begin_ts"], "cf2": ["end_ts"]},
                         {"begin_ts": F.date_format("begin_ts", stamp), "end_ts": F.date_format("end_ts", stamp)})


def unpivot_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from larkspur.operators.reshape import unpivot_columns
    feed = read_table(spark, tables_dir, "product_feed")
    return unpivot_columns(feed, ["barcode", "feed_dt"], ["category_1", "category_2"])
