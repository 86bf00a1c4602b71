"""Decoding log records: words, reading-time lines, compressed payloads and trace entries.

Everything is a column expression except gunzip, which runs as an Arrow-batched pandas UDF with
the standard library's ``zlib``; it is applied to one column and returns (body, error).
"""

from __future__ import annotations

import zlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larkspur.functions import dates


def tokenize(text: Column) -> Column:
    """Words of a text split on the single space U+0020.

    Inner empty tokens stay, trailing empty ones go, a text of only spaces has no words and the
    empty text is one empty word. Other white space stays inside words.
    """
    parts = F.split(text, " ", -1)
    n_keep = F.size(parts) - F.coalesce(F.length(F.regexp_extract(text, r"( *)\z", 1)), F.lit(0))
    only_spaces = (F.length(text) > 0) & (F.length(F.regexp_replace(text, " ", "")) == 0)
    return F.when(text.isNull(), F.lit(None)).when(only_spaces, F.array().cast("array<string>")) \
        .otherwise(F.slice(parts, 1, F.greatest(n_keep, F.lit(1))))


def words(df: DataFrame, text: str, keep: list[str] | None = None) -> DataFrame:
    """One row per word with its 0-based position."""
    return df.select(*(keep or []), F.posexplode(tokenize(F.col(text))).alias("pos", "word"))


def query_pairs(field: Column) -> Column:
    """``k=v&...`` as an array of (k, v) structs; tokens without ``=`` are dropped."""
    tokens = F.split(field, "&", -1)
    kept = F.filter(tokens, lambda t: t.contains("="))
    return F.transform(kept, lambda t: F.struct(F.split(t, "=", 2)[0].alias("k"), F.split(t, "=", 2)[1].alias("v")))


def last_value(pairs: Column, name: str) -> Column:
    """The value of the last pair named ``name``, or null."""
    return F.try_element_at(F.filter(pairs, lambda p: p["k"] == name), F.lit(-1))["v"]


def parse_reading_lines(logs: DataFrame, line: str = "line") -> DataFrame:
    """Reading-log lines as ``(dt at UTC+8, user_id, duration)`` plus ``_ok``, false for skipped lines."""
    fields = F.split(F.col(line), r"\|", -1)
    pairs = query_pairs(F.try_element_at(fields, F.lit(3)))
    reading = last_value(pairs, "readingTime").try_cast("long")
    duration = last_value(pairs, "logTime").try_cast("long")
    user = last_value(pairs, "userId")
    ok = (F.size(fields) >= 3) & dates.date_at_offset(reading).isNotNull() & duration.isNotNull() & user.isNotNull()
    return logs.select("*", dates.date_at_offset(reading).alias("dt"), user.alias("user_id"),
                       duration.alias("duration"), F.coalesce(ok, F.lit(False)).alias("_ok"))


_INFLATED = T.StructType([T.StructField("body", T.StringType()), T.StructField("error", T.StringType())])


def _gunzip_one(raw) -> tuple[str | None, str | None]:
    if raw is None:
        return None, "payload is not valid base64"
    try:
        data = zlib.decompress(bytes(raw), zlib.MAX_WBITS | 16)
    except zlib.error as exc:
        return None, f"not gzip: {exc}"
    try:
        return data.decode("utf-8"), None
    except UnicodeDecodeError as exc:
        return None, f"not UTF-8: {exc}"


@F.pandas_udf(_INFLATED)
def gunzip_text(raw: pd.Series) -> pd.DataFrame:
    """Gunzip binary values to UTF-8 text; a failure gives a null body and an error text."""
    out = [_gunzip_one(v) for v in raw]
    return pd.DataFrame(out, columns=["body", "error"])


def split_record(message: Column, sep: str = "#;#") -> tuple[Column, Column, Column]:
    """``thread_no#;#log_type#;#payload`` split at most twice."""
    parts = F.split(message, sep, 3)
    return (F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2)),
            F.try_element_at(parts, F.lit(3)))


def inflate_payloads(records: DataFrame, value: str = "value") -> DataFrame:
    """Decode the base64 gzip payload of each JSON-wrapped ``#;#`` record."""
    message = F.get_json_object(F.col(value), "$.message")
    thread_no, log_type, payload = split_record(message)
    raw = F.try_to_binary(payload, F.lit("base64"))
    staged = records.select("*", thread_no.alias("thread_no"), log_type.alias("log_type"),
                            raw.alias("_raw"), message.isNull().alias("_bad_json"))
    inflated = staged.withColumn("_inf", gunzip_text(F.col("_raw")))
    body = F.when(~F.col("_bad_json"), F.col("_inf.body"))
    error = F.when(F.col("_bad_json"), F.lit("value is not JSON with a message")).otherwise(F.col("_inf.error"))
    return inflated.select(*records.columns, "thread_no", "log_type", body.alias("body"),
                           F.replace(body, F.lit("#;#"), F.lit("\n")).alias("body_lines"), error.alias("error"))


# Level names of trace entries, for levels 1 to 6.
TRACE_LEVELS = ["[TRACE]", "[DEBUG]", "[INFO]", "[WARN]", "[ERROR]", "[FATAL]"]
DEFAULT_LEVEL = "[DEBUG]"
# Labels of trace log types 1 to 9.
LOG_TYPE_LABELS = ["柜面输入接口", "网关输入接口", "核心输入接口", "输入接口", "数据库日志", "输出接口", "核心输出接口",
                   "网关输出接口", "柜面输出接口"]
# Digit naming each field of a trace entry.
FIELD_DIGITS = {"level": "0", "date": "1", "time": "2", "session": "3", "prefix": "4", "db_thread": "5",
                "tx_level": "6", "service": "7", "procedure": "8", "message": "9"}


def name_of_code(code: Column, names: list[str]) -> Column:
    """The name that a code from 1 on stands for; null for any other text."""
    number = code.try_cast("int")
    return F.when(number.between(1, len(names)), F.get(F.array(*[F.lit(x) for x in names]), number - 1))


def trace_field(entry: Column, name: str) -> Column:
    """A field of a trace entry without its leading digit, the last one if it is repeated, or null."""
    named = F.filter(F.split(entry, "#,#", -1), lambda f: F.substring(f, 1, 1) == FIELD_DIGITS[name])
    return F.substring(F.try_element_at(named, F.lit(-1)), 2, 1 << 30)


def trace_level(entry: Column) -> Column:
    """The entry's level name; a level outside 1 to 6 is the default one."""
    return F.coalesce(name_of_code(trace_field(entry, "level"), TRACE_LEVELS), F.lit(DEFAULT_LEVEL))


def trace_line(entry: Column) -> Column:
    """One entry as text: date, time, level, prefix, service, procedure and message."""
    date = F.coalesce(trace_field(entry, "date"), F.lit(" " * 10))
    time = F.coalesce(trace_field(entry, "time"), F.lit(" " * 12))
    return F.concat_ws(" ", date, time, trace_level(entry), *[trace_field(entry, c) for c in ("prefix", "service", "procedure", "message")])


def trace_entries(records: DataFrame, value: str = "value") -> DataFrame:
    """The records with their ``thread_no``, ``label`` and ``entries``, plus ``_ok``, false for records that cannot be decoded."""
    inflated = inflate_payloads(records, value)
    label = name_of_code(F.col("log_type"), LOG_TYPE_LABELS)
    ok = F.col("body").isNotNull() & label.isNotNull() & F.col("thread_no").isNotNull()
    entries = F.filter(F.split(F.col("body"), "#;#", -1), lambda e: F.length(e) > 0)
    return inflated.select(*records.columns, "thread_no", label.alias("label"), entries.alias("entries"), F.coalesce(ok, F.lit(False)).alias("_ok"))


def decode_trace_logs(records: DataFrame, value: str = "value") -> DataFrame:
    """Readable text per trace record, plus ``_ok``, false for records that cannot be decoded."""
    text = F.concat(F.lit("thread_no="), F.col("thread_no"), F.lit(" log_type="), F.col("label"), F.lit("\n"),
                    F.array_join(F.transform("entries", trace_line), "\n"))
    return trace_entries(records, value).select(*records.columns, text.alias("text"), "_ok")


def service_errors(records: DataFrame, value: str = "value") -> DataFrame:
    """One row per service and message pattern of the error and fatal entries, with their numbers and the offsets they span.

    A pattern is the message with every number replaced by ``<n>``, so that repeats of one fault meet.
    """
    entries = trace_entries(records, value).where("_ok").select("offset", F.explode("entries").alias("entry"))
    errors = entries.select("offset", trace_level(F.col("entry")).alias("level"), trace_field(F.col("entry"), "service").alias("service"),
                            F.regexp_replace(trace_field(F.col("entry"), "message"), "[0-9]+", "<n>").alias("pattern"))
    return errors.where(F.col("level").isin("[ERROR]", "[FATAL]")).groupBy("service", "pattern").agg(
        F.count("*").alias("n_entries"), F.count_if(F.col("level") == "[FATAL]").alias("n_fatal"),
        F.count_distinct("offset").alias("n_records"), F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"))
