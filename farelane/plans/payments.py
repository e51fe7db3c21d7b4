"""Payment screening: decode both dialects, route, triage, explain and alert.

Every rule is a stateless column expression over decoded payments, so the
same functions run on a table and on a stream, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions import korean_amount
from farelane.functions.scalar import stripped
from farelane.session import new_work_dir
from farelane.sources.messages import decode_payment_messages, method_is, payee_is
from farelane.sources.sinks import append_new_keys, publish, write_batch
from farelane.sources.tables import read_table, stream_table
from farelane.streaming.runner import StreamPaths, drain_batches
from farelane.streaming.windows import windows_from_stream

FRAUD_TOPIC = "fraud_payments"
LEGIT_TOPIC = "legit_payments"
DEFAULT_CHANNEL = "#fraud-alerts"
#: Payments of one payer are counted over this time, which is also how late one may come.
VELOCITY_WINDOW = "10 minutes"

# ------------------------------------------------------------------ operators


def route_by_method(payments: DataFrame) -> DataFrame:
    """Bitcoin payments go to the fraud topic, all others to the legit topic."""
    return payments.withColumn(
        "route", F.when(method_is("BITCOIN"), F.lit(FRAUD_TOPIC)).otherwise(F.lit(LEGIT_TOPIC))
    )


def route_by_method_or_payee(payments: DataFrame) -> DataFrame:
    """Suspicious when paid in bitcoin or to a stranger."""
    suspicious = method_is("BITCOIN") | payee_is("stranger")
    return payments.withColumn(
        "route", F.when(suspicious, F.lit(FRAUD_TOPIC)).otherwise(F.lit(LEGIT_TOPIC))
    )


def fraud_reason_list() -> Column:
    """Every rule that fired, bitcoin first, then the unregistered payee."""
    return F.array_compact(
        F.array(
            F.when(method_is("BITCOIN"), F.lit("bitcoin")),
            F.when(payee_is("stranger"), F.lit("stranger_payee")),
        )
    )


def triage(fraud: DataFrame) -> DataFrame:
    """Bitcoin payments: alert for strangers, otherwise processed."""
    outcome = F.when(payee_is("stranger"), F.lit("alert")).otherwise(F.lit("processed"))
    message = F.when(
        payee_is("stranger"),
        F.format_string("ALERT: bitcoin payment of %s to stranger %s", F.col("amount"), F.col("payee")),
    ).otherwise(
        F.format_string("processed bitcoin payment of %s to %s", F.col("amount"), F.col("payee"))
    )
    return fraud.withColumn("outcome", outcome).withColumn("message", message)


def dispatch(legit: DataFrame) -> DataFrame:
    """Legit payments by card network; other methods cannot be processed."""
    outcome = (
        F.when(method_is("VISA"), F.lit("visa"))
        .when(method_is("MASTERCARD"), F.lit("mastercard"))
        .otherwise(F.lit("unable_to_process"))
    )
    message = (
        F.when(outcome == "visa", F.format_string("processing VISA payment of %s to %s", "amount", "payee"))
        .when(
            outcome == "mastercard",
            F.format_string("processing MASTERCARD payment of %s to %s", "amount", "payee"),
        )
        .otherwise(
            F.format_string("ALERT: unable to process payment method %s (amount %s to %s)", "method", "amount", "payee")
        )
    )
    return legit.withColumn("outcome", outcome).withColumn("message", message)


def alert_rows(flagged: DataFrame, channel: str = DEFAULT_CHANNEL) -> DataFrame:
    """One chat alert per flagged payment, with a stable id from its log position."""
    text = F.format_string(
        "[fraud] %s %s | method=%s payee=%s amount=%s | reasons: %s",
        F.coalesce(F.date_format("local_date", "yyyy-MM-dd"), F.lit("?")),
        F.coalesce(F.col("local_time"), F.lit("?")),
        F.col("method"),
        F.coalesce(F.col("payee"), F.lit("")),
        F.coalesce(F.col("amount").cast("string"), F.lit("")),
        F.array_join(F.col("reasons"), ", "),
    )
    return flagged.select(
        "partition",
        "offset",
        F.format_string("%s-%d-%d", F.col("topic"), F.col("partition"), F.col("offset")).alias("alert_id"),
        F.lit(channel).alias("channel"),
        text.alias("text"),
    )


def decoded_payments(spark: SparkSession, root: str) -> DataFrame:
    """Decodable payments of the payments table (undecodable ones left out)."""
    good, _ = decode_payment_messages(read_table(spark, root, "payments"))
    return good


# ------------------------------------------------------------------- queries


def payment_message_decode(spark: SparkSession, root: str) -> DataFrame:
    """Typed payments; undecodable messages are written to a quarantine table."""
    good, bad = decode_payment_messages(read_table(spark, root, "payments"))
    bad.write.mode("overwrite").parquet(new_work_dir(spark, "payments_quarantine"))
    return good.select(
        "partition", "offset", "dialect", "method", "payee", "amount", "local_date", "local_time", "event_ts"
    )


def _route_and_publish(spark: SparkSession, routed: DataFrame, job: str) -> DataFrame:
    out = routed.select("partition", "offset", "route", F.col("value").cast("string").alias("value"))
    publish(out.select(F.col("route").alias("topic"), "value"), new_work_dir(spark, job))
    return out


def payment_routing_by_method(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's route by method alone; payloads are published to the routed topics."""
    return _route_and_publish(spark, route_by_method(decoded_payments(spark, root)), "routes_by_method")


def payment_routing_by_method_or_payee(spark: SparkSession, root: str) -> DataFrame:
    """Each payment's route by method or payee; payloads are published to the routed topics."""
    return _route_and_publish(
        spark, route_by_method_or_payee(decoded_payments(spark, root)), "routes_by_method_or_payee"
    )


def fraud_triage(spark: SparkSession, root: str) -> DataFrame:
    """Bitcoin payments with an alert for strangers and a processed note otherwise."""
    fraud = route_by_method(decoded_payments(spark, root)).where(F.col("route") == FRAUD_TOPIC)
    return triage(fraud).select("partition", "offset", "payee", "amount", "outcome", "message")


def legit_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Payments routed legit by method, dispatched by card network or flagged as unprocessable."""
    legit = route_by_method(decoded_payments(spark, root)).where(F.col("route") == LEGIT_TOPIC)
    return dispatch(legit).select("partition", "offset", "method", "payee", "amount", "outcome", "message")


def flagged_with_reasons(payments: DataFrame) -> DataFrame:
    """Payments flagged by the method-or-payee rule, with every rule that fired."""
    return (
        route_by_method_or_payee(payments)
        .where(F.col("route") == FRAUD_TOPIC)
        .withColumn("reasons", fraud_reason_list())
    )


def fraud_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Flagged payments and their reasons, bitcoin first, then unregistered payee."""
    return flagged_with_reasons(decoded_payments(spark, root)).select(
        "partition", "offset", "method", "payee", "amount", "reasons"
    )


def fraud_alert_outbox(spark: SparkSession, root: str, channel: str = DEFAULT_CHANNEL, outbox: str | None = None) -> DataFrame:
    """Alerts appended to an outbox table; a rerun adds no alert twice."""
    alerts = alert_rows(flagged_with_reasons(decoded_payments(spark, root)), channel)
    path = outbox or new_work_dir(spark, "fraud_outbox")
    append_new_keys(alerts, path, ["alert_id"])
    return spark.read.parquet(path)


def screen(payments: DataFrame) -> DataFrame:
    """Route by the method-or-payee rule, attach reasons and the consumer's status."""
    routed = route_by_method_or_payee(payments)
    fraud = F.col("route") == FRAUD_TOPIC
    return routed.withColumn(
        "reasons", F.when(fraud, fraud_reason_list()).otherwise(F.array().cast("array<string>"))
    ).withColumn("status", F.when(fraud, F.lit("alerted")).otherwise(F.lit("accepted")))


def screening_batches(folder: str, channel: str = DEFAULT_CHANNEL):
    """foreachBatch handler of the screening stream.

    Each batch writes its quarantine, routed topic payloads, alert outbox
    rows and screening results into folders keyed by batch id; a batch
    replayed after a restart replaces them, so every message is handled
    exactly once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, bad = decode_payment_messages(batch)
        write_batch(bad, f"{folder}/quarantine", batch_id)
        screened = screen(good).persist()
        write_batch(
            screened.select(F.col("route").alias("topic"), F.col("value").cast("string").alias("value")),
            f"{folder}/topics",
            batch_id,
        )
        write_batch(
            alert_rows(screened.where(F.col("route") == FRAUD_TOPIC), channel), f"{folder}/outbox", batch_id
        )
        write_batch(
            screened.select("partition", "offset", "route", "reasons", "status"), f"{folder}/screened", batch_id
        )
        screened.unpersist()
        batch.unpersist()

    return handle


SCREENED_SCHEMA = "partition int, offset bigint, route string, reasons array<string>, status string"


def screen_payment_stream(messages: DataFrame, folder: str) -> DataFrame:
    """Drain a payment-message stream through screening into ``folder``; resumable from it."""
    drain_batches(messages, StreamPaths.under(folder), "append", screening_batches(folder))
    return messages.sparkSession.read.schema(SCREENED_SCHEMA).parquet(f"{folder}/screened").select(
        "partition", "offset", "route", "reasons", "status"
    )


def payment_screening_end_to_end(
    spark: SparkSession, root: str, folder: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Continuous screening of the payment stream; resumable from its checkpoint."""
    return screen_payment_stream(
        stream_table(spark, root, "payments", max_files), folder or new_work_dir(spark, "payment_screening")
    )


def multi_sink_batches(folder: str):
    """One read of each batch feeds two sinks, each with its own filter."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good, _ = decode_payment_messages(batch)
        routed = route_by_method_or_payee(good).select("partition", "offset", "route").persist()
        write_batch(routed.where(F.col("route") == FRAUD_TOPIC).drop("route"), f"{folder}/fraud", batch_id)
        write_batch(routed.where(F.col("route") != FRAUD_TOPIC).drop("route"), f"{folder}/legit", batch_id)
        routed.unpersist()
        batch.unpersist()

    return handle


def payment_multi_sink(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Fraud and legit routes of the payment stream written to two folders from one read."""
    return route_to_two_sinks(stream_table(spark, root, "payments"), folder or new_work_dir(spark, "payment_multi_sink"))


def route_to_two_sinks(messages: DataFrame, folder: str) -> DataFrame:
    """Drain a payment-message stream into fraud/ and legit/ below ``folder``; resumable from it."""
    spark = messages.sparkSession
    drain_batches(messages, StreamPaths.under(folder), "append", multi_sink_batches(folder))
    schema = "partition int, offset bigint"
    fraud = spark.read.schema(schema).parquet(f"{folder}/fraud").select(F.lit("fraud").alias("sink"), "partition", "offset")
    legit = spark.read.schema(schema).parquet(f"{folder}/legit").select(F.lit("legit").alias("sink"), "partition", "offset")
    return fraud.unionByName(legit)


def payer_payments(messages: DataFrame) -> DataFrame:
    """Payments with a known payer and time; the payload stays, to tell a resent message from a new payment."""
    good, _ = decode_payment_messages(messages)
    return good.where(F.col("payer_id").isNotNull() & F.col("event_ts").isNotNull()).select(
        "payer_id", "value", "event_ts", "amount"
    )


def velocity_alerts(stream: DataFrame, folder: str, n: int = 5, slide: str = "1 minute") -> DataFrame:
    """Payers with more than ``n`` payments within ten minutes, per window; resumable from ``folder``.

    A message that a producer sent again counts once. Payments are counted per window before they are shuffled,
    so a busy payer costs no more than a quiet one. Only their number matters, so each is summed as 1 and no
    amount is carried along.
    """
    payments = payer_payments(stream).withColumn("one", F.lit(1))
    found = windows_from_stream(
        stream.sparkSession, payments, StreamPaths.under(folder),
        ["payer_id"], "event_ts", "one", VELOCITY_WINDOW, "sliding", VELOCITY_WINDOW, slide,
        copies=["payer_id", "value"], having=F.col("ticks") > n,
    )
    return found.select("payer_id", "w_start", "w_end", F.col("ticks").alias("payments"))


def payment_velocity_alerts(
    spark: SparkSession, root: str, n: int = 5, slide: str = "1 minute", folder: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Streaming alerts on payers who pay unusually often within ten minutes."""
    return velocity_alerts(
        stream_table(spark, root, "payer_payments", max_files), folder or new_work_dir(spark, "payment_velocity"), n, slide
    )


def payment_daily_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per Seoul local date and method (upper-cased, trimmed): payments, amount and flagged share.

    A daily view of how payment methods shift and how many payments the
    method-or-payee rule flags.
    """
    routed = route_by_method_or_payee(decoded_payments(spark, root))
    return routed.groupBy("local_date", F.upper(stripped("method")).alias("method")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("route") == FRAUD_TOPIC).alias("flagged"),
    )


def payment_dialect_union(spark: SparkSession, root: str) -> DataFrame:
    """Dialect A rows followed by dialect B rows, mapped to common columns."""
    p = decoded_payments(spark, root)
    cols = ["dialect", "method", "payee", "amount", "local_date"]
    a = p.where(F.col("dialect") == "A").select(*cols)
    b = p.where(F.col("dialect") == "B").select(*cols)
    return a.union(b)


def payment_amount_korean(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """Payment amounts spelled in Sino-Korean numerals for alert texts."""
    return decoded_payments(spark, root).select(
        "partition", "offset", "amount", korean_amount("amount", suffix).alias("amount_korean")
    )


def increment_json_field(value: Column, field: str | None = None, by: int | float = 1) -> Column:
    """Add ``by`` to one unquoted numeric field of a JSON object, keeping all other keys.

    Without ``field`` the payment dialect's amount key is used (AMOUNT, else
    amount). Payloads that are not JSON objects, or whose field is missing or
    no number, pass through unchanged.
    """
    text = value.cast("string")
    parsed = F.from_json(text, "map<string,variant>")
    key = F.lit(field) if field else F.when(F.array_contains(F.map_keys(parsed), "AMOUNT"), "AMOUNT").otherwise("amount")
    held = F.try_element_at(parsed, key)
    numeric = F.schema_of_variant(held).rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)")
    whole = F.try_variant_get(held, "$", "string").try_cast("decimal(38,0)") + F.lit(by)
    part = F.try_variant_get(held, "$", "double") + F.lit(by)
    is_whole = F.schema_of_variant(held).rlike(r"^BIGINT|,0\)$") & F.lit(isinstance(by, int))
    raised = F.parse_json(F.when(is_whole, whole.cast("string")).otherwise(part.cast("string")))
    changed = F.to_json(F.transform_values(parsed, lambda k, v: F.when(k == key, raised).otherwise(v)))
    return F.when(numeric, F.coalesce(changed, text)).otherwise(text)


def payment_amount_json_increment(
    spark: SparkSession, root: str, field: str | None = None, by: int | float = 1
) -> DataFrame:
    """Payment payloads with one numeric field increased, every other key kept."""
    return read_table(spark, root, "payments").select(
        "partition", "offset", increment_json_field(F.col("value"), field, by).alias("value")
    )


# ------------------------------------------------------------- oracle SQL

# Unicode white space at either end.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_EDGE_SPACE = f"^{_WS}|{_WS}$"

_DECODED = """
WITH raw AS (
  SELECT "partition", "offset", "topic", decode(value) AS v FROM payments
), obj AS (
  SELECT "partition", "offset", "topic",
         CASE WHEN NOT json_valid(v) THEN '{}' WHEN json_type(v) = 'OBJECT' THEN v ELSE '{}' END AS v,
         CASE WHEN NOT json_valid(v) THEN false ELSE json_type(v) = 'OBJECT' END AS is_obj
  FROM raw
), f AS (
  SELECT "partition", "offset", "topic",
    CASE WHEN is_obj THEN v ->> '$.PAYMENT_TYPE' END AS a_method,
    CASE WHEN is_obj THEN v ->> '$.method' END AS b_method,
    CASE WHEN is_obj THEN v ->> '$.TO' END AS a_to,
    CASE WHEN is_obj THEN v ->> '$.to' END AS b_to,
    CASE WHEN is_obj THEN v ->> '$.AMOUNT' END AS a_amount,
    CASE WHEN is_obj THEN v ->> '$.amount' END AS b_amount,
    CASE WHEN is_obj THEN v ->> '$.DATE' END AS a_date,
    CASE WHEN is_obj THEN v ->> '$.date' END AS b_date,
    CASE WHEN is_obj THEN v ->> '$.TIME' END AS a_time,
    CASE WHEN is_obj THEN v ->> '$.time' END AS b_time
  FROM obj
), d AS (
  SELECT "partition", "offset", "topic",
    CASE WHEN a_method IS NOT NULL THEN 'A' WHEN b_method IS NOT NULL THEN 'B' END AS dialect,
    CASE WHEN a_method IS NOT NULL THEN a_method ELSE b_method END AS method,
    CASE WHEN a_method IS NOT NULL THEN coalesce(a_to, b_to) ELSE coalesce(b_to, a_to) END AS payee,
    TRY_CAST(trim(CASE WHEN a_method IS NOT NULL THEN a_amount ELSE b_amount END) AS BIGINT) AS amount,
    CASE WHEN a_method IS NOT NULL THEN CAST(try_strptime(a_date, '%m/%d/%Y') AS DATE)
         ELSE CAST(try_strptime(b_date, '%Y-%m-%d') AS DATE) END AS local_date,
    CASE WHEN a_method IS NOT NULL THEN a_time ELSE b_time END AS local_time
  FROM f
), decoded AS (
  SELECT *,
    CASE WHEN local_date IS NOT NULL AND local_time IS NOT NULL THEN
      timezone('Asia/Seoul', try_strptime(strftime(local_date, '%Y-%m-%d') || ' ' || local_time, '%Y-%m-%d %H:%M:%S'))
    END AS event_ts,
    upper(bare_method) = 'BITCOIN' AS is_bitcoin,
    coalesce(lower(bare_payee) = 'stranger', false) AS to_stranger
  FROM (SELECT *, regexp_replace(method, '""" + _EDGE_SPACE + """', '', 'g') AS bare_method,
               regexp_replace(payee, '""" + _EDGE_SPACE + """', '', 'g') AS bare_payee FROM d)
  WHERE dialect IS NOT NULL
)
"""

PAYMENT_MESSAGE_DECODE_SQL = _DECODED + """
SELECT "partition", "offset", dialect, method, payee, amount, local_date, local_time, event_ts FROM decoded
"""

PAYMENT_ROUTING_BY_METHOD_SQL = _DECODED + """
SELECT d."partition", d."offset",
       CASE WHEN is_bitcoin THEN 'fraud_payments' ELSE 'legit_payments' END AS route,
       decode(p.value) AS value
FROM decoded d JOIN payments p ON d."partition" = p."partition" AND d."offset" = p."offset"
"""

PAYMENT_ROUTING_BY_METHOD_OR_PAYEE_SQL = _DECODED + """
SELECT d."partition", d."offset",
       CASE WHEN is_bitcoin OR to_stranger THEN 'fraud_payments' ELSE 'legit_payments' END AS route,
       decode(p.value) AS value
FROM decoded d JOIN payments p ON d."partition" = p."partition" AND d."offset" = p."offset"
"""

FRAUD_REASONS_SQL = _DECODED + """
SELECT "partition", "offset", method, payee, amount,
       list_filter([CASE WHEN is_bitcoin THEN 'bitcoin' END,
                    CASE WHEN to_stranger THEN 'stranger_payee' END], lambda x: x IS NOT NULL) AS reasons
FROM decoded WHERE is_bitcoin OR to_stranger
"""

PAYMENT_SCREENING_END_TO_END_SQL = _DECODED + """
SELECT "partition", "offset",
       CASE WHEN is_bitcoin OR to_stranger THEN 'fraud_payments' ELSE 'legit_payments' END AS route,
       list_filter([CASE WHEN is_bitcoin THEN 'bitcoin' END,
                    CASE WHEN to_stranger THEN 'stranger_payee' END], lambda x: x IS NOT NULL) AS reasons,
       CASE WHEN is_bitcoin OR to_stranger THEN 'alerted' ELSE 'accepted' END AS status
FROM decoded
"""

PAYMENT_MULTI_SINK_SQL = _DECODED + """
SELECT CASE WHEN is_bitcoin OR to_stranger THEN 'fraud' ELSE 'legit' END AS sink, "partition", "offset"
FROM decoded
"""

PAYMENT_DAILY_METHOD_MIX_SQL = _DECODED + """
SELECT local_date, upper(bare_method) AS method, count(*) AS payments, sum(amount) AS amount,
       count(*) FILTER (WHERE is_bitcoin OR to_stranger) AS flagged
FROM decoded GROUP BY 1, 2
"""

PAYMENT_VELOCITY_ALERTS_SQL = (
    _DECODED.replace('"topic"', '"topic", payer_id, value').replace("decode(value) AS v FROM payments", "decode(value) AS v FROM payer_payments")
    + """
, paid AS (
  SELECT DISTINCT payer_id, value, epoch_us(event_ts) // 60000000 AS minute
  FROM decoded WHERE payer_id IS NOT NULL AND event_ts IS NOT NULL
), per_window AS (
  SELECT payer_id, unnest(range(minute - 9, minute + 1)) AS s FROM paid
)
SELECT payer_id, make_timestamptz(s * 60000000) AS w_start, make_timestamptz((s + 10) * 60000000) AS w_end,
       count(*) AS payments
FROM per_window GROUP BY payer_id, s HAVING count(*) > 5
"""
)

FRAUD_TRIAGE_SQL = _DECODED + """
SELECT "partition", "offset", payee, amount,
       CASE WHEN to_stranger THEN 'alert' ELSE 'processed' END AS outcome,
       CASE WHEN to_stranger
            THEN 'ALERT: bitcoin payment of ' || coalesce(CAST(amount AS VARCHAR), 'null')
                 || ' to stranger ' || coalesce(payee, 'null')
            ELSE 'processed bitcoin payment of ' || coalesce(CAST(amount AS VARCHAR), 'null')
                 || ' to ' || coalesce(payee, 'null') END AS message
FROM decoded WHERE is_bitcoin
"""

LEGIT_DISPATCH_SQL = _DECODED + """
, o AS (
  SELECT *, CASE WHEN upper(bare_method) = 'VISA' THEN 'visa'
                 WHEN upper(bare_method) = 'MASTERCARD' THEN 'mastercard'
                 ELSE 'unable_to_process' END AS outcome
  FROM decoded WHERE NOT is_bitcoin
)
SELECT "partition", "offset", method, payee, amount, outcome,
       CASE outcome
         WHEN 'visa' THEN 'processing VISA payment of ' || coalesce(CAST(amount AS VARCHAR), 'null')
                          || ' to ' || coalesce(payee, 'null')
         WHEN 'mastercard' THEN 'processing MASTERCARD payment of ' || coalesce(CAST(amount AS VARCHAR), 'null')
                          || ' to ' || coalesce(payee, 'null')
         ELSE 'ALERT: unable to process payment method ' || coalesce(method, 'null') || ' (amount '
              || coalesce(CAST(amount AS VARCHAR), 'null') || ' to ' || coalesce(payee, 'null') || ')'
       END AS message
FROM o
"""

PAYMENT_DIALECT_UNION_SQL = _DECODED + """
SELECT dialect, method, payee, amount, local_date FROM decoded
"""
