"""Messages made up for these tests: odd white space, nested keys and values of the wrong type."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farelane.plans.payments import increment_json_field, route_by_method_or_payee
from farelane.sources.messages import decode_payment_messages, decode_post_messages, decode_trip_messages


def _messages(spark, topic, values):
    rows = [(topic, 0, k, bytearray(v.encode())) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary").withColumn(
        "timestamp", F.lit("2021-01-01").cast("timestamp")
    )


def test_rules_ignore_any_white_space_around_a_value(spark):
    pairs = [("\tBitcoin\n", "me"), ("VISA", "\u3000Stranger\u00a0"), ("bit coin", "a stranger"), ("VISA", "me")]
    payments, _ = decode_payment_messages(_messages(spark, "p", [json.dumps({"method": m, "to": t}) for m, t in pairs]))
    routes = [r.route for r in route_by_method_or_payee(payments).orderBy("offset").collect()]
    assert routes == ["fraud_payments", "fraud_payments", "legit_payments", "legit_payments"]


@pytest.mark.parametrize(
    "before,after",
    [
        ('{"meta":{"amount":3},"amount":7}', {"meta": {"amount": 3}, "amount": 8}),
        ('{"AMOUNT":1.5,"amount":2}', {"AMOUNT": 2.5, "amount": 2}),
        ('{"amount":12345678901234567890,"x":[1,null]}', {"amount": 12345678901234567891, "x": [1, None]}),
        ('{"amount":"7","z":null}', None),
        ('{"note":"amount"}', None),
        ("[7]", None),
        ("no json", None),
    ],
)
def test_only_the_named_number_grows(spark, before, after):
    out = spark.createDataFrame([(before,)], "v string").select(increment_json_field(F.col("v"))).first()[0]
    assert (out == before) if after is None else (json.loads(out) == after)


def test_trip_arrays_hold_strings_only(spark):
    good, bad = decode_trip_messages(_messages(spark, "trips", [json.dumps(["1"] * 18), json.dumps([1] * 18), json.dumps(["1"] * 17 + [None])]))
    assert [r.offset for r in good.collect()] == [0]
    assert sorted(r.offset for r in bad.collect()) == [1, 2]


def test_posts_need_string_text_and_time(spark):
    time = "2021-01-01T00:00:00.000Z"
    data = [{"text": "hi", "created_at": time}, {"text": 5, "created_at": time}, {"text": "hi", "created_at": 5}, {"text": "hi"}]
    posts = decode_post_messages(_messages(spark, "posts", [json.dumps({"data": d}) for d in data])).collect()
    assert [(r.offset, r.data.text, r.data.created_at) for r in posts] == [(0, "hi", time)]
