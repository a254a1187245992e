import os
import random
from collections import defaultdict

import pytest

from vidpulse.operators import audience
from vidpulse.plans import audience_reports as reports
from vidpulse.plans import audience_sql as sql

from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    ("playlist_add_effect", reports.playlist_add_effect, sql.ADD_EFFECT_SQL),
    ("weekly_region_charts", reports.weekly_region_charts, sql.REGION_CHARTS_SQL),
    ("related_videos", reports.related_videos, sql.RELATED_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, name, job, reference, tables):
    folder = os.path.join(data_root(), tables)
    assert assert_same(job(spark, folder), reference, folder) > 0


def test_related_videos_equal_all_pairs(spark):
    random.seed(5)
    held = defaultdict(set)
    for video in range(60):
        for playlist in random.sample(range(6), random.choice([1, 1, 1, 2, 3])):
            held[f"v{video:02}"].add(f"p{playlist}")
    held["alone"].add("p-alone")
    views = {video: random.choice([None, 5, 5, 7]) for video in held if video != "v07"}
    expected = set()
    for video, own in held.items():
        scored = [(-len(own & its) / len(own | its), views.get(other) is None, -(views.get(other) or 0), other)
                  for other, its in held.items() if other != video and own & its]
        expected |= {(video, rank, row[3], len(own & held[row[3]]), -row[0])
                     for rank, row in enumerate(sorted(scored)[:4], 1)}
    # Every crawl lists its videos again.
    items = spark.createDataFrame([(p, v) for v, ps in held.items() for p in ps] * 2,
                                  "playlist_id string, video_id string")
    latest = spark.createDataFrame(list(views.items()), "video_id string, views long")
    found = audience.related_videos(items, latest, 4)
    assert {tuple(row) for row in found.collect()} == expected
    assert audience.related_videos(items.limit(0), latest, 4).isEmpty()
