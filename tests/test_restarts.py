"""Streaming jobs stopped after each wave of input and started again on the
same checkpoint give the same result as one uninterrupted run."""

from __future__ import annotations

import pytest

from farelane.plans import payments as PA
from farelane.plans import posts as PO
from farelane.plans import trip_feed as TF


def _waves(spark, root, table, source, n=3):
    df = spark.read.parquet(f"{root}/{table}.parquet")
    for i, part in enumerate(df.randomSplit([1.0] * n, seed=7)):
        part.write.parquet(f"{source}/wave={i}")
        yield df.schema


def _stream(spark, schema, source):
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(source)
    )


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _same(a, b) -> bool:
    return len(a) == len(b) and all(
        x == pytest.approx(y) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b)
    )


@pytest.mark.parametrize(
    "table,job",
    [
        ("trip_feed", TF.ingest_trip_messages),
        ("trips", TF.zone_revenue_updates),
        ("trips", TF.first_seen_codes),
        ("posts", PO.word_counts_restated),
        ("payments", PA.screen_payment_stream),
        ("payments", PA.route_to_two_sinks),
    ],
    ids=[
        "trip_feed_ingest", "stream_zone_revenue", "stream_distinct_trip_codes", "stream_word_count",
        "payment_screening", "payment_multi_sink",
    ],
)
def test_restarted_equals_uninterrupted(spark, odd, tmp_path, table, job):
    source, folder = str(tmp_path / "source"), str(tmp_path / "job")
    out = None
    for schema in _waves(spark, odd, table, source):
        out = job(_stream(spark, schema, source), folder)
    whole = job(_stream(spark, spark.read.parquet(f"{odd}/{table}.parquet").schema, source), str(tmp_path / "once"))
    got, want = _rows(out), _rows(whole)
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)
