"""Schemas and fixed settings shared by every stage of the pipeline."""

from __future__ import annotations

from pyspark.sql import types as T

# The topic as landed, with the columns of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# One decoded message: the snapshot fields plus where and when it arrived.
DECODED_COLUMNS = ["topic", "partition", "offset", "arrived_at", "video_id", "title",
                   "views", "comments", "likes", "observed_at", "valid"]

# The keyed table: one row per video, first snapshot wins.
STORE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("views", T.LongType()),
    T.StructField("comments", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("updated_at", T.DateType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]

# The warehouse files hold the store without its date, which lives in the folder.
EXPORT_DATA_SCHEMA = T.StructType(STORE_SCHEMA.fields[:5])
PARTITION_COLUMN = "updated_at"

PLAYLIST_PAGES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("playlist_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

VIDEO_PAGES_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("page_token", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# The poller stamps messages with its wall clock at UTC+7.
POLLER_UTC_OFFSET_HOURS = 7

# Largest value a 32-bit signed integer column can hold.
INT32_MAX = 2147483647

# CSV layout of the warehouse files: headerless, comma separated, '"' quotes with
# '\' escapes, '\n' between records, spaces kept, NULL as an empty field and the
# empty string as "". Quoted fields may span lines, so reads are multi-line.
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# On read an empty unquoted field is NULL by itself; the null marker is set to text
# no title holds so that a quoted "" stays an empty string.
CSV_READ_OPTIONS = dict(CSV_WRITE_OPTIONS, multiLine="true", mode="PERMISSIVE",
                        nullValue="\u0000\u0001\u0000")

# Records per written CSV file; multi-line CSV cannot be split on read, so files
# are kept bounded.
CSV_MAX_RECORDS_PER_FILE = 1_000_000
