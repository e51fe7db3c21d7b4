"""Decoding and encoding of message payloads held in a log envelope.

An envelope row is ``(topic, partition, offset, timestamp, value binary)``.
Every decoder is a set of native column expressions, so the same function
serves a batch table and a stream; each returns the decodable rows and,
separately, the rows to quarantine with their envelope.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampType

from farelane.functions.scalar import stripped, words_whitespace

ENVELOPE = ["topic", "partition", "offset", "timestamp", "value"]


def with_parsed(df: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add ``parsed`` as column ``name``, evaluated once per row.

    Filters on a parsed payload would otherwise be pushed below the
    projection with the parse copied into them, parsing each message several
    times; a one-element ``explode`` is a generator the optimizer does not
    push predicates through, so every payload is parsed exactly once.
    """
    return df.select("*", F.explode(F.array(parsed)).alias(name))


# --------------------------------------------------------------------- trips

# The 18 trip fields in message (and table) order, with their types.
TRIP_FIELDS: list[tuple[str, object]] = [
    ("VendorID", IntegerType()),
    ("tpep_pickup_datetime", TimestampType()),
    ("tpep_dropoff_datetime", TimestampType()),
    ("passenger_count", IntegerType()),
    ("trip_distance", DoubleType()),
    ("RatecodeID", IntegerType()),
    ("store_and_fwd_flag", StringType()),
    ("PULocationID", IntegerType()),
    ("DOLocationID", IntegerType()),
    ("payment_type", IntegerType()),
    ("fare_amount", DoubleType()),
    ("extra", DoubleType()),
    ("mta_tax", DoubleType()),
    ("tip_amount", DoubleType()),
    ("tolls_amount", DoubleType()),
    ("improvement_surcharge", DoubleType()),
    ("total_amount", DoubleType()),
    ("congestion_surcharge", DoubleType()),
]
TRIP_FIELD_NAMES = [n for n, _ in TRIP_FIELDS]
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CSV_TOPIC = "taxi-trips"
ARRAY_TOPIC = "trips"


def _field(text: Column, dtype) -> Column:
    empty_to_null = F.when(text == "", F.lit(None)).otherwise(text)
    if isinstance(dtype, TimestampType):
        return F.try_to_timestamp(empty_to_null, F.lit(TRIP_TIME_FORMAT))
    if isinstance(dtype, StringType):
        return empty_to_null
    return empty_to_null.try_cast(dtype)


def _is_text(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def trip_fields(messages: DataFrame) -> DataFrame:
    """Add ``_fields``: the payload's 18 texts, or null when it does not decode.

    CSV lines (topic taxi-trips) are split on every comma; JSON arrays (topic
    trips) must hold exactly 18 strings. One trailing newline is ignored, and
    a replayed header line (first field VendorID) does not decode.
    """
    text = F.regexp_replace(F.col("value").cast("string"), r"\n\z", "")
    csv = F.split(text, ",", -1)
    items = F.from_json(text, "array<variant>")
    arr = F.when(F.forall(items, _is_text), F.transform(items, _text))
    fields = F.when(F.col("topic") == CSV_TOPIC, csv).when(F.col("topic") == ARRAY_TOPIC, arr)
    parsed = with_parsed(messages, "_all", fields)
    all_fields = F.col("_all")
    ok = (F.size(all_fields) == len(TRIP_FIELDS)) & (F.get(all_fields, 0) != "VendorID")
    return parsed.withColumn("_fields", F.when(ok, all_fields)).drop("_all")


def decode_trip_fields(df: DataFrame) -> DataFrame:
    """Typed trip columns from ``_fields`` by position; unparsable fields are null."""
    return df.select(
        *[c for c in df.columns if c != "_fields"],
        *[_field(F.get(F.col("_fields"), i), t).alias(n) for i, (n, t) in enumerate(TRIP_FIELDS)],
    ).drop("value", "timestamp")


def decode_trip_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded trips with their envelope, undecodable envelopes)."""
    tagged = trip_fields(messages)
    good = decode_trip_fields(tagged.where(F.col("_fields").isNotNull()))
    bad = tagged.where(F.col("_fields").isNull()).drop("_fields")
    return good, bad


def _trip_text(name: str, dtype) -> Column:
    c = F.col(name)
    if isinstance(dtype, TimestampType):
        t = F.date_format(c, TRIP_TIME_FORMAT)
    else:
        t = c.cast("string")
    return F.coalesce(t, F.lit(""))


def encode_trip_messages(trips: DataFrame, fmt: str = "csv") -> DataFrame:
    """Trip rows as message payloads: a CSV line ending in a newline, or a JSON array of strings.

    Nulls become empty text and times ``yyyy-MM-dd HH:mm:ss``; decoding the
    payload with :func:`decode_trip_messages` gives the row back.
    """
    texts = [_trip_text(n, t) for n, t in TRIP_FIELDS]
    if fmt == "csv":
        value = F.concat(F.concat_ws(",", *texts), F.lit("\n"))
    elif fmt == "array":
        value = F.to_json(F.array(*texts))
    else:
        raise ValueError("fmt must be 'csv' or 'array'")
    return trips.select(value.alias("value"))


# ------------------------------------------------------------------ payments

SEOUL = "Asia/Seoul"

# Keys of the two payment dialects: A uses upper-case keys and US dates,
# B lower-case keys and ISO dates.
DIALECT_A = {"method": "PAYMENT_TYPE", "payee": "TO", "amount": "AMOUNT", "date": "DATE", "time": "TIME"}
DIALECT_B = {"method": "method", "payee": "to", "amount": "amount", "date": "date", "time": "time"}
DATE_FORMAT_A = "MM/dd/yyyy"
DATE_FORMAT_B = "yyyy-MM-dd"


def _payment_map(value: Column) -> Column:
    # Every value is read as text: numbers keep their digits, strings their content.
    return F.from_json(value.cast("string"), "map<string,string>")


def decode_payment_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed payments, undecodable envelopes).

    A payment decodes when its payload is a JSON object with a non-null method
    under dialect A's key or dialect B's key (A wins when both are present).
    Amounts are whole numbers, quoted digits accepted; dates parse by dialect;
    ``event_ts`` is the local date and time read as Seoul time.
    """
    m = F.col("_m")
    a_method = F.element_at(m, DIALECT_A["method"])
    b_method = F.element_at(m, DIALECT_B["method"])
    dialect = F.when(a_method.isNotNull(), F.lit("A")).when(b_method.isNotNull(), F.lit("B"))
    tagged = with_parsed(messages, "_m", F.when(F.col("value").isNotNull(), _payment_map(F.col("value"))))
    tagged = tagged.withColumn("dialect", F.when(m.isNotNull(), dialect))

    def pick(field: str) -> Column:
        a = F.element_at(m, DIALECT_A[field])
        b = F.element_at(m, DIALECT_B[field])
        return F.when(F.col("dialect") == "A", F.coalesce(a, b) if field == "payee" else a).otherwise(
            F.coalesce(b, a) if field == "payee" else b
        )

    local_date = F.when(
        F.col("dialect") == "A", F.try_to_date(pick("date"), DATE_FORMAT_A)
    ).otherwise(F.try_to_date(pick("date"), DATE_FORMAT_B))
    good = tagged.where(F.col("dialect").isNotNull()).select(
        *[c for c in messages.columns],
        "dialect",
        pick("method").alias("method"),
        pick("payee").alias("payee"),
        F.trim(pick("amount")).try_cast("long").alias("amount"),
        local_date.alias("local_date"),
        pick("time").alias("local_time"),
    )
    local_ts = F.try_to_timestamp(
        F.concat_ws(" ", F.date_format("local_date", "yyyy-MM-dd"), F.col("local_time")),
        F.lit("yyyy-MM-dd HH:mm:ss"),
    )
    good = good.withColumn(
        "event_ts",
        F.when(
            F.col("local_date").isNotNull() & F.col("local_time").isNotNull(),
            F.to_utc_timestamp(local_ts, SEOUL),
        ),
    )
    bad = tagged.where(F.col("dialect").isNull()).select(*messages.columns)
    return good, bad


def method_is(name: str) -> Column:
    """Rule test on the method, ignoring case and surrounding white space."""
    return F.upper(stripped("method")) == name


def payee_is(name: str) -> Column:
    """Rule test on the payee, ignoring case and surrounding white space (null never matches)."""
    return F.coalesce(F.lower(stripped("payee")) == name, F.lit(False))


# --------------------------------------------------------------------- posts

POST_SCHEMA = (
    "data struct<id string, text variant, created_at variant, author_id string, lang string,"
    " attachments struct<media_keys array<string>>,"
    " referenced_tweets array<struct<type string, id string>>>"
)


def parse_iso_instant(text: Column) -> Column:
    """ISO-8601 UTC text (trailing Z and fractional seconds allowed) as a timestamp."""
    return text.try_cast("timestamp")


def decode_post_messages(messages: DataFrame) -> DataFrame:
    """Decodable posts: payload JSON with a ``data`` object holding string text and created_at.

    Adds ``data`` (the parsed object) and ``created_ts``; messages without
    data (control messages, broken JSON) are left out.
    """
    parsed = with_parsed(messages, "_p", F.from_json(F.col("value").cast("string"), POST_SCHEMA))
    return (
        parsed.where(
            F.col("_p.data").isNotNull()
            & _is_text(F.col("_p.data.text"))
            & _is_text(F.col("_p.data.created_at"))
        )
        .withColumn("data", F.col("_p.data").withField("text", _text(F.col("_p.data.text"))).withField("created_at", _text(F.col("_p.data.created_at"))))
        .withColumn("created_ts", parse_iso_instant(F.col("data.created_at")))
        .drop("_p")
    )


def post_words(text: Column) -> Column:
    """Whitespace-separated words of a post text (Unicode white space separates)."""
    return words_whitespace(text)
