"""Every job with reference SQL, on the small tables with NULLs, repeated rows and
repeated keys."""

import os

import pytest

from tests.conftest import data_root


def test_odd_tables_daily_refresh_rerun(spark, scratch):
    from collections import Counter
    from vidpulse.plans import daily_refresh
    from tests.test_daily_refresh import _expected_refresh
    odd = os.path.join(data_root(), "odd")
    first = Counter(tuple(r) for r in daily_refresh.daily_refresh(spark, odd, work=f"{scratch}/d").collect())
    assert first == _expected_refresh(odd)
    again = Counter(tuple(r) for r in daily_refresh.daily_refresh(spark, odd, work=f"{scratch}/d").collect())
    assert again == first
