"""Column expressions for the topic's messages.

A message value is UTF-8 JSON text with six upper-case fields::

    {"VIDEO_ID": "...", "TITLE": "...", "VIEWS": 1, "COMMENTS": 2, "LIKES": 3,
     "DATE": "2026-03-01 07:10:38.703063"}

Decoding is exact: the value is parsed once into a variant, and each field is
taken only when its JSON type is the expected one, so a string ``"12"`` is not a
counter and a number is not an id. Everything stays inside the JVM; no Python UDF
is involved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.functions import timecols
from vidpulse.functions.pages import parse_object
from vidpulse.schemas import POLLER_UTC_OFFSET_HOURS

# Field names of a message, in the order the producer writes them.
MESSAGE_FIELDS = ["VIDEO_ID", "TITLE", "VIEWS", "COMMENTS", "LIKES", "DATE"]

# Poller time as written: date, time and an optional fraction of 1 to 6 digits.
POLLER_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Reasons for refusing a message, in the order they are checked.
REJECT_REASONS = ["null_value", "not_utf8", "not_json", "no_video_id"]

_OBJECT_START = r"^[ \t\n\r]*\{"


def _json_type(variant: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, path, "variant"))


def _json_string(variant: Column, path: str) -> Column:
    return F.when(_json_type(variant, path) == F.lit("STRING"),
                  F.try_variant_get(variant, path, "string"))


def _json_bigint(variant: Column, path: str) -> Column:
    # Integers that fit 64 bits are typed BIGINT; larger ones become DECIMAL and
    # fractions DECIMAL or DOUBLE, all of which give NULL.
    return F.when(_json_type(variant, path) == F.lit("BIGINT"),
                  F.try_variant_get(variant, path, "bigint"))


def parse_poller_time(text: Column) -> Column:
    """Zone-less timestamp of a poller time string; NULL if unreadable or impossible."""
    return F.when(text.rlike(POLLER_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def decode_messages(topic: DataFrame) -> DataFrame:
    """Decode Kafka-shaped rows into typed snapshot columns with a validity flag.

    Keeps ``topic``, ``partition``, ``offset`` and ``value``; adds ``arrived_at``
    (the broker timestamp), the snapshot fields, ``valid`` and ``reject_reason``.
    Exact copies of a landed row are not removed here; see ``distinct_messages``.
    """
    utf8 = F.is_valid_utf8(F.col("value"))
    text = F.when(utf8, F.col("value").cast("string"))
    staged = topic.select(
        "topic", "partition", "offset", F.col("timestamp").alias("arrived_at"), "value",
        utf8.alias("_utf8"),
        parse_object(text).alias("_v"),
    )
    v = F.col("_v")
    video_id = _json_string(v, "$.VIDEO_ID")
    valid = F.coalesce(video_id != F.lit(""), F.lit(False))
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("_utf8"), F.lit("not_utf8"))
              .when(v.isNull(), F.lit("not_json"))
              .when(~valid, F.lit("no_video_id")))
    fields = F.struct(
        video_id.alias("video_id"),
        _json_string(v, "$.TITLE").alias("title"),
        _json_bigint(v, "$.VIEWS").alias("views"),
        _json_bigint(v, "$.COMMENTS").alias("comments"),
        _json_bigint(v, "$.LIKES").alias("likes"),
        parse_poller_time(_json_string(v, "$.DATE")).alias("observed_at"),
        valid.alias("valid"),
        reason.alias("reject_reason"),
    )
    # The fields leave through a one-row generator: a later filter on ``valid``
    # then stays above it instead of being pushed below, where it would parse
    # every message a second time.
    decoded = staged.select("topic", "partition", "offset", "arrived_at", "value",
                            F.inline(F.array(fields)))
    return decoded.select(
        "topic", "partition", "offset", "arrived_at", "video_id", "title", "views",
        "comments", "likes", "observed_at", "valid", "reject_reason", "value",
    )


def distinct_messages(topic: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); landed exact copies collapse."""
    return topic.dropDuplicates(["topic", "partition", "offset"])


def arrival_order() -> Column:
    """Sort key of arrival: broker timestamp, then partition, then offset."""
    return F.struct("arrived_at", "partition", "offset", "topic")


def field_signature(value: Column) -> Column:
    """Top-level JSON field names of a message in written order, joined by ','.

    '' for an empty object; NULL when the value is NULL, not UTF-8 or not an object.
    """
    text = F.when(F.is_valid_utf8(value), value.cast("string"))
    keys = F.json_object_keys(F.when(text.rlike(_OBJECT_START), text))
    return F.array_join(keys, ",")


def encode_message(video_id: Column, title: Column, views: Column, comments: Column,
                   likes: Column, observed_instant: Column) -> tuple[Column, Column]:
    """Key and value of a message in the topic's layout.

    The key is the video id as UTF-8 bytes. The value is a JSON object with all six
    fields, NULLs written as JSON null, and ``DATE`` the observation instant on the
    poller's clock (UTC+7) with six fraction digits.
    """
    poller_time = timecols.wall_clock(observed_instant, POLLER_UTC_OFFSET_HOURS)
    body = F.struct(
        video_id.alias("VIDEO_ID"), title.alias("TITLE"), views.alias("VIEWS"),
        comments.alias("COMMENTS"), likes.alias("LIKES"),
        F.date_format(poller_time, "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("DATE"),
    )
    key = F.encode(video_id, "UTF-8")
    value = F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8")
    return key, value


# Separators of the delimited message layout: between fields, between a key and its
# value, and at the end of the record.
DELIMITED_FIELD_SEPARATOR = ', "'
DELIMITED_KEY_SEPARATOR = ": "
DELIMITED_RECORD_END = "}"
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
_SECONDS_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _literal_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r"\.^$|?*+()[]{}" else ch for ch in text)


def _delimited_integer(raw: Column) -> Column:
    trimmed = F.trim(raw)
    return F.when(trimmed.rlike(_SIGNED_INTEGER), trimmed.try_cast("bigint"))


def delimited_fields(value: Column, field_sep: str = DELIMITED_FIELD_SEPARATOR,
                     key_sep: str = DELIMITED_KEY_SEPARATOR,
                     record_end: str = DELIMITED_RECORD_END) -> list[Column]:
    """Six typed fields cut from message text by position, as a delimited record.

    The text is split on ``field_sep``; each part is split on ``key_sep`` and its
    second piece is the raw field. Id and title stay verbatim (quotes included);
    counters are signed decimal integers after trimming spaces; the last field is
    cut at ``record_end`` and its 19 characters from the second one are read as
    ``YYYY-MM-DD HH:MM:SS``. A missing part or piece gives NULL.
    """
    text = value.cast("string")
    parts = F.split(text, _literal_regex(field_sep), -1)

    def raw(k: int) -> Column:
        return F.get(F.split(F.get(parts, k), _literal_regex(key_sep), -1), 1)

    date_raw = F.substring_index(raw(5), record_end, 1)
    date_text = F.substring(date_raw, 2, 19)
    dates = F.when(date_text.rlike(_SECONDS_TIME), date_text.try_cast("timestamp_ntz"))
    return [
        raw(0).alias("video_id"),
        raw(1).alias("title"),
        _delimited_integer(raw(2)).alias("views"),
        _delimited_integer(raw(3)).alias("comments"),
        _delimited_integer(raw(4)).alias("likes"),
        dates.alias("dates"),
    ]
