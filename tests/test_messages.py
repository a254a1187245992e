"""Message decoding edge cases and round trips on generated values."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidpulse.functions import messages
from vidpulse.operators import snapshots
from vidpulse.schemas import TOPIC_SCHEMA
from vidpulse.sources import warehouse

BASE = {"VIDEO_ID": "v1", "TITLE": "Plain", "VIEWS": 10, "COMMENTS": 2, "LIKES": 3,
        "DATE": "2024-01-05 10:20:30.123456"}


def _topic(spark, values):
    t0 = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = [(None, v, "t", 0, i, t0 + dt.timedelta(seconds=i), 1) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_SCHEMA)


def _msg(**changes):
    body = dict(BASE, **changes)
    return json.dumps({k: v for k, v in body.items() if v is not ...}).encode()


def test_decoding_edge_cases(spark):
    # Made-up messages for the test, one per edge case.
    values = [
        _msg(),
        _msg(TITLE="Spark: an introduction"),
        _msg(TITLE='The "best" talk'),
        json.dumps(dict(BASE, TITLE="é")).encode(),
        _msg(TITLE="Ends with comma, "),
        json.dumps({"VIDEO_ID": "v1", "TITLE": "Plain", "LIKES": 3, "COMMENTS": 2,
                    "VIEWS": 10, "DATE": BASE["DATE"]}).encode(),
        _msg(VIEWS=3000000000),
        _msg(DATE="2024-01-05 10:20:30"),
        _msg(DATE="soon"),
        _msg(DATE="2024-02-30 10:20:30"),
        _msg(VIEWS="12"),
        _msg(LIKES=1.5),
        _msg(VIEWS=99999999999999999999),
        None, b"", b"{}", b'{"VIDEO_ID": "v1"', b"\xff\xfe", b"[1, 2]",
        _msg(VIDEO_ID=""), _msg(VIDEO_ID=7), _msg(VIDEO_ID=...),
    ]
    rows = messages.decode_messages(_topic(spark, values)).orderBy("offset").collect()
    r = {i: row for i, row in enumerate(rows)}
    assert (r[0].video_id, r[0].title, r[0].views, r[0].likes) == ("v1", "Plain", 10, 3)
    assert r[0].observed_at == dt.datetime(2024, 1, 5, 10, 20, 30, 123456)
    assert r[1].title == "Spark: an introduction"
    assert r[2].title == 'The "best" talk'
    assert r[3].title == "é"
    assert (r[4].title, r[4].views, r[4].likes) == ("Ends with comma, ", 10, 3)
    assert (r[5].views, r[5].likes) == (10, 3)
    assert r[6].views == 3000000000
    assert r[7].observed_at == dt.datetime(2024, 1, 5, 10, 20, 30)
    assert r[8].observed_at is None and r[8].valid
    assert r[9].observed_at is None
    assert r[10].views is None and r[11].likes is None and r[12].views is None
    reasons = [r[i].reject_reason for i in range(13, 22)]
    assert reasons == ["null_value", "not_json", "no_video_id", "not_json", "not_utf8", "not_json",
                       "no_video_id", "no_video_id", "no_video_id"]
    assert all(r[i].valid for i in range(13))


def test_first_write_wins_by_arrival(spark):
    # Made-up messages: a later message with higher counters and an earlier DATE.
    values = [_msg(), _msg(VIEWS=99, DATE="2024-01-01 00:00:00"), _msg(VIDEO_ID="v2")]
    first = {r.video_id: r for r in snapshots.first_snapshots(
        messages.decode_messages(_topic(spark, values)).where("valid")).collect()}
    assert first["v1"].views == 10 and first["v1"].updated_at == dt.date(2024, 1, 5)
    assert set(first) == {"v1", "v2"}


text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=40)
counter = st.one_of(st.none(), st.integers(min_value=-2**63, max_value=2**63 - 1))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(text.filter(lambda s: s != ""), st.one_of(st.none(), text),
                          counter, counter, counter), min_size=1, max_size=60))
def test_encode_then_decode_round_trip(spark, rows):
    t = dt.datetime(2026, 3, 1, 1, 2, 3, 456789, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(i, *r, t) for i, r in enumerate(rows)],
                               "i int, video_id string, title string, views long, "
                               "comments long, likes long, observed_at timestamp")
    key, value = messages.encode_message(F.col("video_id"), F.col("title"), F.col("views"),
                                         F.col("comments"), F.col("likes"), F.col("observed_at"))
    topic = df.select(key.alias("key"), value.alias("value"), F.lit("t").alias("topic"),
                      F.lit(0).alias("partition"), F.col("i").cast("long").alias("offset"),
                      F.col("observed_at").alias("timestamp"), F.lit(1).alias("timestampType"))
    back = {r.offset: r for r in messages.decode_messages(topic).collect()}
    for i, (vid, title, views, comments, likes) in enumerate(rows):
        got = back[i]
        assert (got.video_id, got.title, got.views, got.comments, got.likes) == \
            (vid, title, views, comments, likes)
        assert got.observed_at == dt.datetime(2026, 3, 1, 8, 2, 3, 456789)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.one_of(st.none(), text, st.sampled_from(
    ["\\N", "", " x ", 'a,"b"\\', "two\nlines", "\r\n", "\\", '"'])), counter),
    min_size=1, max_size=60))
def test_csv_export_round_trip(spark, rows):
    import tempfile
    path = tempfile.mkdtemp(prefix="vidpulse-csv-", dir="/tmp") + "/t"
    df = spark.createDataFrame(
        [(f"v{i}", title, views, None, 1, dt.date(2025, 1, 1 + i % 3))
         for i, (title, views) in enumerate(rows)],
        "video_id string, title string, views long, comments long, likes long, updated_at date")
    warehouse.write_partitions(df, path)
    back = {r.video_id: tuple(r) for r in warehouse.read_partitions(spark, path).collect()}
    assert back == {r[0]: tuple(r) for r in df.collect()}


def _delimited_by_hand(text):
    import re
    parts = text.split(', "')

    def raw(k):
        if k >= len(parts):
            return None
        pieces = parts[k].split(": ")
        return pieces[1] if len(pieces) > 1 else None

    def integer(v):
        if v is None:
            return None
        v = v.strip(" ")
        if re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63:
            return int(v)
        return None

    d = raw(5)
    stamp = None
    if d is not None:
        d = d.split("}")[0][1:20]
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", d):
            try:
                stamp = dt.datetime.strptime(d, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                stamp = None
    return (raw(0), raw(1), integer(raw(2)), integer(raw(3)), integer(raw(4)), stamp)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(
    st.text(alphabet=': ,"}{12a-', max_size=60),
    st.builds(lambda t, v: json.dumps(dict(BASE, TITLE=t, VIEWS=v)),
              st.text(alphabet=': ,"a', max_size=15), st.integers(-10**20, 10**20))),
    min_size=1, max_size=40))
def test_delimited_fields_follow_the_positional_rules(spark, texts):
    # Made-up message texts, some in the producer's layout and some arbitrary.
    df = _topic(spark, [t.encode() for t in texts])
    got = {r.offset: tuple(r)[1:] for r in df.select(
        "offset", *messages.delimited_fields(F.col("value"))).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _delimited_by_hand(t), t


def test_only_whole_objects_and_exact_texts_are_read(spark):
    from vidpulse.functions import pages

    # Made-up message bodies.
    texts = ['{"VIDEO_ID": "a"} junk', '{"VIDEO_ID": "a"}, {"VIDEO_ID": "b"}', ' {"VIDEO_ID": "a"}\n',
             '{"VIDEO_ID": "a", "DATE": "2026-03-01 07:10:38\\n"}', '{"VIDEO_ID": "a"}] junk',
             '{"VIDEO_ID": "a"}, 1] junk', '{"VIDEO_ID": "a"}}']
    topic = spark.createDataFrame(
        [("t", 0, i, bytearray(text, "utf-8")) for i, text in enumerate(texts)],
        "topic string, partition int, offset long, value binary").withColumn(
        "timestamp", F.current_timestamp())
    rows = {r["offset"]: r for r in messages.decode_messages(topic).collect()}
    assert [rows[i]["valid"] for i in range(7)] == [False, False, True, True, False, False, False]
    assert rows[3]["observed_at"] is None
    body = spark.createDataFrame([('{"a": "12\\n", "b": "12"}',)], "body string")
    parsed = pages.parse_body(F.col("body"))
    assert tuple(body.select(pages.counter_text(parsed, "$.a"),
                             pages.counter_text(parsed, "$.b")).first()) == (None, 12)
