import math
import os

import pytest

from vidpulse.plans import growth

from tests.conftest import data_root


def _mean_log_error(rows, col):
    return sum(abs(math.log1p(r[col]) - math.log1p(r["actual"])) for r in rows) / len(rows)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_forecast_beats_last_value(spark, scale):
    rows = [r.asDict() for r in growth.view_growth_forecast(
        spark, os.path.join(data_root(), scale)).collect()]
    assert rows
    assert all(r["predicted"] >= 0 for r in rows)
    assert _mean_log_error(rows, "predicted") <= _mean_log_error(rows, "baseline")


def test_forecast_uses_only_the_past(spark, medium):
    import datetime as dt
    rows = growth.view_growth_forecast(spark, medium).collect()
    assert min(r.day for r in rows) >= dt.date(2026, 5, 1)
    assert len({(r.video_id, r.day) for r in rows}) == len(rows)


def test_growth_clusters_cover_videos_and_order_labels(spark, medium):
    rows = growth.video_growth_clusters(spark, medium).collect()
    assert rows
    assert {r.label for r in rows} <= set(growth.GROWTH_LABELS)
    by_label = {}
    for r in rows:
        by_label.setdefault(r.label, []).append(r.growth_per_day)
    means = {k: sum(v) / len(v) for k, v in by_label.items()}
    if "viral" in means and "stalled" in means:
        assert means["viral"] >= means["stalled"]
