import pytest
from pyspark.sql import functions as F

from tributary.functions import avro

EVENT = avro.RecordSchema("BizEvent", (("eventId", "string"), ("eventTimestamp", "long")))
SUPER = avro.RecordSchema(
    "SuperBizEvent",
    (("eventId", "string"), ("eventEventId", "string"), ("eventTimestamp", "long"), ("eventPublishTimestamp", "long")),
)
READER = [("eventId", "string", "event_id"), ("eventTimestamp", "long", "event_ts")]


@pytest.mark.parametrize(
    "event_id,ts,body",
    [("a", 1, "026102"), ("", 0, "0000"), ("é", -1, "04c3a901"), ("ab", 64, "0461628001"),
     ("a", 1700000000000, "026180a0abfef962")],
)
def test_golden_bodies(spark, event_id, ts, body):
    df = spark.createDataFrame([(event_id, ts)], "id string, ts long")
    got = df.select(F.hex(avro.encode_body({"eventId": F.col("id"), "eventTimestamp": F.col("ts")}, EVENT))).first()[0]
    assert got.lower() == body
    framed = df.select(F.hex(avro.encode_framed({"eventId": F.col("id"), "eventTimestamp": F.col("ts")}, EVENT, 1))).first()[0]
    assert framed.lower() == "0000000001" + body


def test_golden_four_field_body(spark):
    df = spark.createDataFrame([("a", "b", 1, 2)], "a string, b string, t long, u long")
    cols = {"eventId": F.col("a"), "eventEventId": F.col("b"), "eventTimestamp": F.col("t"), "eventPublishTimestamp": F.col("u")}
    assert df.select(F.hex(avro.encode_body(cols, SUPER))).first()[0].lower() == "026102620204"


def _decode(spark, hex_values, writers):
    df = spark.createDataFrame([(h,) for h in hex_values], "h string").withColumn("value", F.unhex("h"))
    df = df.repartition(2)
    return avro.decode_frames(df, "value", writers, READER).orderBy("h").collect()


def test_writer_versions_resolve_to_reader(spark):
    writers = {
        1: EVENT,
        2: avro.RecordSchema("BizEvent", (("eventTimestamp", "long"), ("eventId", "string"))),
        3: avro.RecordSchema("BizEvent", (("eventId", "string"), ("eventTimestamp", "long"), ("note", "string"))),
        4: avro.RecordSchema("BizEvent", (("eventId", "string"), ("eventTimestamp", "int"))),
        5: avro.RecordSchema("BizEvent", (("eventId", "string"),)),
    }
    # Message bytes below, broken ones included, are made up for the test.
    cases = {
        "0000000001026102": ("a", 1, None),
        "0000000002020261": ("a", 1, None),
        "00000000030261020278": ("a", 1, None),
        "0000000004026102": ("a", 1, None),
        "00000000050261": (None, None, "missing_field"),
        "0100000001026102": (None, None, "bad_magic"),
        "0000000063026102": (None, None, "unknown_schema"),
        "000000": (None, None, "short_header"),
        "00000000010261": (None, None, "bad_body"),
        "000000000102610200": (None, None, "bad_body"),
        "0000000001036102": (None, None, "bad_body"),
        "00000000010a6102": (None, None, "bad_body"),
        "0000000001ffffffffffffffffffff01": (None, None, "bad_body"),
    }
    rows = _decode(spark, list(cases), writers)
    for r in rows:
        assert (r.event_id, r.event_ts, r.reason) == cases[r.h], r.h
    by = {r.h: r for r in rows}
    assert by["000000"].header_id is None and by["0100000001026102"].header_id == 1
    assert by["0100000001026102"].schema_id is None and by["0000000063026102"].schema_id == 99


def test_null_value_is_skipped_not_quarantined(spark):
    df = spark.createDataFrame([(None,)], "value binary")
    r = avro.decode_frames(df, "value", {1: EVENT}, READER).first()
    assert r.reason is None and r.event_id is None


def test_round_trip_extremes(spark, tmp_path):
    values = [0, 1, -1, 63, -64, 64, 2**31 - 1, -(2**31), 2**62, -(2**63), 2**63 - 1]
    ids = ["", "x", "é" * 70, "a" * 200, "ünï-cödé 日本"]
    rows = [(i, v) for i in ids for v in values]
    df = spark.createDataFrame(rows, "id string, ts long")
    enc = df.withColumn("value", avro.encode_framed({"eventId": F.col("id"), "eventTimestamp": F.col("ts")}, EVENT, 1))
    enc.write.parquet(str(tmp_path / "messages"))
    dec = avro.decode_frames(spark.read.parquet(str(tmp_path / "messages")), "value", {1: EVENT}, READER)
    bad = dec.where("reason is not null or event_id <> id or event_ts <> ts").count()
    assert bad == 0 and dec.count() == len(rows)


def test_unsupported_schema_is_rejected():
    with pytest.raises(avro.UnsupportedSchema):
        avro.RecordSchema.parse('{"type":"record","name":"X","fields":[{"name":"a","type":["null","string"]}]}')
    with pytest.raises(avro.UnsupportedSchema):
        avro.RecordSchema.parse('{"type":"record","name":"X","fields":[{"name":"a","type":"double"}]}')
