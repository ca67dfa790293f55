"""Live-message and provider jobs against expected-result SQL."""

from __future__ import annotations

import pytest

from helioguard.plans import live as V
from helioguard.plans import provider as P
from tests.compare import assert_matches_sql

CASES = [
    (V.stream_readings, V.STREAM_READINGS_SQL),
    (V.stream_rejects, V.STREAM_REJECTS_SQL),
    (V.stream_window_advice, V.STREAM_WINDOW_ADVICE_SQL),
    (V.live_uv_advisory, V.STREAM_WINDOW_ADVICE_SQL),
    (V.window_advice_dense, V.WINDOW_ADVICE_DENSE_SQL),
    (V.stream_city_window_advice, V.STREAM_CITY_WINDOW_ADVICE_SQL),
    (V.stream_event_window_advice, V.STREAM_EVENT_WINDOW_ADVICE_SQL),
    (V.stream_current_uv, V.STREAM_CURRENT_UV_SQL),
    (V.stream_daily_max, V.STREAM_DAILY_MAX_SQL),
    (V.stream_city_advice, V.STREAM_CITY_ADVICE_SQL),
    (V.live_display, V.LIVE_DISPLAY_SQL),
    (V.batch_summaries, V.BATCH_SUMMARIES_SQL),
    (V.readings_archive, V.READINGS_ARCHIVE_SQL),
    (V.city_advice_changes, V.CITY_ADVICE_CHANGES_SQL),
    (P.api_flatten, P.API_FLATTEN_SQL),
    (P.api_response_rejects, P.API_RESPONSE_REJECTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql)
