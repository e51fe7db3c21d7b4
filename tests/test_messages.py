"""Trip-message decoding on made-up payloads, including broken ones."""

from __future__ import annotations

from datetime import datetime

from farelane.sources.messages import decode_trip_messages

GOOD_CSV = "2,2021-01-11 22:34:16,2021-01-11 23:22:20,1,13.04,1,N,13,244,1,44,0.5,0.5,10,0,0.3,57.8,2.5"
GOOD_ARRAY = (
    '["1", "2021-06-27 13:50:33", "2021-06-27 14:05:57", "", "0", "1", "N", "94", "118", "1", '
    '"5", "2.5", "0.5", "0.77", "6.55", "0.3", "18.12", ""]'
)


def _envelopes(spark, rows):
    # Every payload below is made up for the test.
    data = [(topic, 0, i, None, payload.encode("utf-8")) for i, (topic, payload) in enumerate(rows)]
    return spark.createDataFrame(data, "topic string, partition int, offset bigint, timestamp timestamp, value binary")


def test_decodes_and_quarantines(spark):
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID," \
             "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount," \
             "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge"
    rows = [
        ("taxi-trips", GOOD_CSV + "\n"),                      # 0: good, trailing newline
        ("taxi-trips", GOOD_CSV),                             # 1: good without newline
        ("taxi-trips", header + "\n"),                        # 2: replayed header
        ("taxi-trips", GOOD_CSV[:40]),                        # 3: truncated line
        ("taxi-trips", GOOD_CSV + ",extra\n"),                # 4: 19 fields
        ("taxi-trips", GOOD_CSV.replace("13.04", "n/a")),     # 5: unparsable distance -> null
        ("trips", GOOD_ARRAY),                                # 6: good array with empty fields
        ("trips", GOOD_ARRAY[:30]),                           # 7: truncated JSON
        ("trips", '["1", "2"]'),                              # 8: too few fields
        ("trips", GOOD_CSV),                                  # 9: CSV on the array topic
        ("other", GOOD_CSV),                                  # 10: unknown topic
        ("taxi-trips", GOOD_CSV + "\n\n"),                    # 11: only one newline is ignored
    ]
    good, bad = decode_trip_messages(_envelopes(spark, rows))
    g = {r.offset: r for r in good.collect()}
    assert sorted(g) == [0, 1, 5, 6, 11]
    assert sorted(r.offset for r in bad.collect()) == [2, 3, 4, 7, 8, 9, 10]
    assert g[0].tpep_pickup_datetime == datetime(2021, 1, 11, 22, 34, 16)
    assert g[0].trip_distance == 13.04 and g[0].total_amount == 57.8 and g[0].VendorID == 2
    assert g[5].trip_distance is None and g[5].fare_amount == 44.0
    assert g[6].passenger_count is None and g[6].congestion_surcharge is None and g[6].store_and_fwd_flag == "N"
    assert g[11].VendorID == 2  # a second newline stays in the last field, which still reads as a number
