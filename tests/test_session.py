"""Jobs that run side by side."""

from __future__ import annotations

from threading import Barrier

import pytest

from vintager.session import at_once


def test_jobs_run_side_by_side_and_keep_their_order(spark):
    # Each job waits for the others, so one after another would never end.
    together = Barrier(3, timeout=60)
    assert at_once(lambda n: (together.wait(), spark.range(n).count())[1], [3, 1, 2]) == [3, 1, 2]
    assert at_once(str, []) == []


def test_an_error_in_one_job_is_raised(spark):
    with pytest.raises(ZeroDivisionError):
        at_once(lambda n: 1 // n, [1, 0])
