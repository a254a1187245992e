"""Results do not depend on the session time zone."""

import pytest

from tests.oracle import assert_same


@pytest.fixture()
def far_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_published_dates_in_another_session_zone(far_zone, medium, scratch):
    from pyspark.sql import functions as F
    from vidpulse.functions import messages
    from vidpulse.plans import daily_refresh as dr
    from tests.test_daily_refresh import PUBLISHED_SQL
    published = dr.publish_snapshot_messages(far_zone, medium, f"{scratch}/appended")
    decoded = messages.decode_messages(published.select(
        "key", "value", F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("bigint").alias("offset"), F.current_timestamp().alias("timestamp")))
    both = published.join(decoded.dropDuplicates(["value"]), "value").select(
        "run_id", "playlist_id", "page_no", "position", "video_id", "title", "views",
        "comments", "likes", "observed_at")
    assert_same(both, PUBLISHED_SQL, medium)
