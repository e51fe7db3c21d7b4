"""Payment decoding, routing and alert texts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from farelane.functions import korean_amount
from farelane.plans import payments as P
from tests.oracle import assert_same

CASES = [
    (P.payment_message_decode, P.PAYMENT_MESSAGE_DECODE_SQL),
    (P.payment_routing_by_method, P.PAYMENT_ROUTING_BY_METHOD_SQL),
    (P.payment_routing_by_method_or_payee, P.PAYMENT_ROUTING_BY_METHOD_OR_PAYEE_SQL),
    (P.fraud_reasons, P.FRAUD_REASONS_SQL),
    (P.payment_dialect_union, P.PAYMENT_DIALECT_UNION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, fn, sql):
    root = request.getfixturevalue(folder)
    assert_same(fn(spark, root), root, sql)


def _envelopes(spark, payloads):
    rows = [("payments", 0, i, None, p.encode("utf-8")) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


# Payment messages below are made up for the test.
SAMPLES = [
    '{"DATE": "04/22/2021", "TIME": "19:34:01", "PAYMENT_TYPE": "BITCOIN", "AMOUNT": 10, "TO": "stranger"}',
    '{"DATE": "04/22/2021", "TIME": "19:34:01", "PAYMENT_TYPE": "visa", "AMOUNT": "7", "TO": " Mom "}',
    '{"date": "2021-03-04", "time": "06:43:31", "method": "TOSS", "to": "STRANGER ", "amount": 12}',
    '{"date": "2021-03-04", "time": "06:43:31", "method": "PAYPAL", "amount": -3}',
    '{"date": "2021-03-04", "time": "06:43:31", "method": null, "to": "dad", "amount": 1}',
    '{"date": "2021-03-04", "time": "06:43',
    '{"DATE": "13/45/2021", "TIME": "x", "PAYMENT_TYPE": "MASTERCARD", "AMOUNT": 1000001, "TO": "me"}',
]


def _decoded(spark):
    tmp = _envelopes(spark, SAMPLES)
    from farelane.sources.messages import decode_payment_messages

    return decode_payment_messages(tmp)


def test_decode_and_quarantine(spark):
    good, bad = _decoded(spark)
    g = {r.offset: r for r in good.collect()}
    assert sorted(g) == [0, 1, 2, 3, 6]
    assert sorted(r.offset for r in bad.collect()) == [4, 5]
    assert g[1].amount == 7 and g[1].payee == " Mom " and g[1].method == "visa"
    assert g[0].event_ts.isoformat() == "2021-04-22T10:34:01"
    assert g[6].local_date is None and g[6].event_ts is None
    assert g[3].payee is None and g[3].amount == -3


def test_rules_follow_the_rule_table(spark):
    good, _ = _decoded(spark)
    r1 = {r.offset: r.route for r in P.route_by_method(good).collect()}
    r2 = {r.offset: r.route for r in P.route_by_method_or_payee(good).collect()}
    assert r1 == {0: "fraud_payments", 1: "legit_payments", 2: "legit_payments", 3: "legit_payments", 6: "legit_payments"}
    assert r2[2] == "fraud_payments" and r2[1] == "legit_payments" and r2[0] == "fraud_payments"
    reasons = {r.offset: r.reasons for r in P.flagged_with_reasons(good).collect()}
    assert reasons == {0: ["bitcoin", "stranger_payee"], 2: ["stranger_payee"]}
    tri = {r.offset: r.outcome for r in P.triage(P.route_by_method(good).where("route = 'fraud_payments'")).collect()}
    assert tri == {0: "alert"}
    disp = {r.offset: r.outcome for r in P.dispatch(good).collect()}
    assert disp[1] == "visa" and disp[6] == "mastercard" and disp[2] == "unable_to_process"


def test_alert_outbox_is_stable_and_not_duplicated(spark, sf001, tmp_path):
    out = str(tmp_path / "outbox")
    first = P.fraud_alert_outbox(spark, sf001, outbox=out).count()
    again = P.fraud_alert_outbox(spark, sf001, outbox=out)
    assert again.count() == first
    rows = again.collect()
    assert len({r.alert_id for r in rows}) == len(rows)
    flagged = {(r.partition, r.offset): r for r in P.fraud_reasons(spark, sf001).collect()}
    assert set(flagged) == {(r.partition, r.offset) for r in rows}
    for r in rows:
        f = flagged[(r.partition, r.offset)]
        for reason in f.reasons:
            assert reason in r.text
        assert f.method in r.text


def test_korean_amounts(spark):
    values = [22000, 21500, 42000, 21250, 68700, 32000, 10, 1, 0, -5, None, 100000000, 10**16, 10**16 - 1, 1000010001]
    df = spark.createDataFrame([(v,) for v in values], "n bigint")
    got = [r[0] for r in df.select(korean_amount("n")).collect()]
    assert got[:6] == ["이만이천", "이만일천오백", "사만이천", "이만일천이백오십", "육만팔천칠백", "삼만이천"]
    assert got[6:11] == ["일십", "일", "", "", None]
    assert got[11] == "일억"
    assert got[12] is None
    assert got[13] == "구천구백구십구조구천구백구십구억구천구백구십구만구천구백구십구"
    assert got[14] == "일십억일만일"
    won = [r[0] for r in df.select(korean_amount("n", "원")).collect()]
    assert won[0] == "이만이천원" and won[8] == ""


def test_json_increment_round_trip(spark, odd):
    df = P.payment_amount_json_increment(spark, odd)
    raw = {(r.partition, r.offset): bytes(r.value).decode("utf-8") for r in spark.read.parquet(f"{odd}/payments.parquet").collect()}
    for r in df.collect():
        before = raw[(r.partition, r.offset)]
        try:
            obj = json.loads(before)
        except ValueError:
            assert r.value == before
            continue
        if not isinstance(obj, dict):
            assert r.value == before
            continue
        key = "AMOUNT" if "AMOUNT" in obj else "amount"
        v = obj.get(key)
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            after = json.loads(r.value)
            assert after[key] == pytest.approx(v + 1)
            assert {k: x for k, x in after.items() if k != key} == {k: x for k, x in obj.items() if k != key}
        else:
            assert r.value == before


def test_korean_query_columns(spark, sf001):
    df = P.payment_amount_korean(spark, sf001, suffix="원")
    assert df.columns == ["partition", "offset", "amount", "amount_korean"]
    assert df.where(F.col("amount") > 0).where(~F.col("amount_korean").endswith("원")).count() == 0


def _spell(n: int) -> str:
    digits = "일이삼사오육칠팔구"
    places = ["", "십", "백", "천"]
    groups = ["", "만", "억", "조"]
    out = []
    s = str(n)
    for g in range((len(s) + 3) // 4 - 1, -1, -1):
        chunk = s[max(0, len(s) - 4 * (g + 1)): len(s) - 4 * g]
        text = "".join(
            digits[int(d) - 1] + places[len(chunk) - 1 - i] for i, d in enumerate(chunk) if d != "0"
        )
        if text:
            out.append(text + groups[g])
    return "".join(out)


def test_korean_amounts_brute_force(spark, odd):
    rows = P.payment_amount_korean(spark, odd, suffix="원").collect()
    assert rows
    for r in rows:
        if r.amount is None or r.amount >= 10**16:
            assert r.amount_korean is None
        elif r.amount <= 0:
            assert r.amount_korean == ""
        else:
            assert r.amount_korean == _spell(r.amount) + "원", r.amount


def test_json_increment_edges(spark):
    from pyspark.sql import functions as F

    # Payment payloads made up for the test.
    payloads = [
        '{"DATE": "04/22/2021", "AMOUNT": 10, "TO": "me"}',
        '{"date": "2021-03-04", "amount": "12", "to": "mom"}',
        '{"memo": "AMOUNT: 5 \\"AMOUNT\\": 7", "amount": 2.5}',
        '{"AMOUNT": -3}',
        '{"AMOUNT": 1',
        '[1, 2]',
    ]
    df = spark.createDataFrame([(p,) for p in payloads], "v string")
    got = [r[0] for r in df.select(P.increment_json_field(F.col("v"))).collect()]
    assert json.loads(got[0]) == {"DATE": "04/22/2021", "AMOUNT": 11, "TO": "me"}
    assert got[1] == payloads[1]
    assert json.loads(got[2]) == {"memo": 'AMOUNT: 5 "AMOUNT": 7', "amount": 3.5}
    assert json.loads(got[3]) == {"AMOUNT": -2}
    assert got[4] == payloads[4] and got[5] == payloads[5]
    by_two = [r[0] for r in df.select(P.increment_json_field(F.col("v"), "AMOUNT", 2)).collect()]
    assert json.loads(by_two[0])["AMOUNT"] == 12 and by_two[1] == payloads[1]
