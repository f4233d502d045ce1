"""Tests that sketch estimates are within their stated error bounds."""

import pytest

from buycast.operators.sketches import find_heavy_browsers
from buycast.plans import profiles
from buycast.plans.shop_sql import LOG_EVENTS, label_days
from tests.support import run_sql


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_activity_quantiles(spark, data_dir):
    count_exprs = ", ".join(
        f"count(*) FILTER (behavior_type = {n}) AS b{n}" for n in range(1, 5)
    )
    user_totals = run_sql(
        data_dir, f"SELECT {count_exprs} FROM behavior_log GROUP BY user_id"
    )
    rows = profiles.approx_user_activity_quantiles(spark, data_dir).collect()
    assert len(rows) == (20 if user_totals.num_rows else 0)
    for row in rows:
        values = sorted(user_totals[f"b{row.behavior_type}"].to_pylist())
        assert (row.user_count, row.max_total) == (len(values), values[-1])
        ranks = [
            rank for rank, value in enumerate(values, start=1) if value == row.estimate
        ]
        target_rank = len(values) * row.permille / 1000
        assert (
            min(abs(rank - target_rank) for rank in ranks) <= 0.0005 * len(values) + 1
        )


def test_heavy_browsers(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        """SELECT event_time::DATE AS day, user_id, count(*) AS browses,
            (sum(count(*)) OVER (PARTITION BY day))::BIGINT AS total
        FROM behavior_log WHERE behavior_type = 1 GROUP BY 1, 2""",
    )
    estimates = {
        row[:2]: row
        for row in profiles.approx_heavy_browsers(spark, data_dir).collect()
    }
    for day, user_id, browse_count, daily_total in zip(
        *exact_counts.to_pydict().values()
    ):
        row = estimates.pop((day, user_id), None)
        if row is None:
            assert browse_count <= 0.01 * daily_total
        else:
            assert (
                browse_count >= 0.008 * daily_total and row.day_browses == daily_total
            )
            assert (
                browse_count
                <= row.browses_estimate
                <= browse_count + 0.002 * daily_total
            )
    assert not estimates


def test_finds_heavy_browser_when_user_count_exceeds_sketch_capacity(spark):
    events_df = spark.range(300_000, numPartitions=6).selectExpr(
        "CASE WHEN id % 99 = 0 THEN -1 WHEN id % 127 = 0 THEN -2 ELSE id END AS user_id",
        "1 AS behavior_type",
        "DATE '2024-12-01' AS event_day",
    )
    (row,) = find_heavy_browsers(events_df, share=0.01, tolerance=0.002).collect()
    assert row.user_id == -1 and 3_031 <= row.browses_estimate <= 3_631


def test_candidate_volumes(spark, data_dir):
    exact_counts = run_sql(
        data_dir,
        f"""WITH {LOG_EVENTS}, {label_days("2024-12-18")}
        SELECT label_day, span, count(*), count(DISTINCT user_id), count(DISTINCT item_id),
            count(DISTINCT (user_id, item_id)), count(DISTINCT (user_id, item_category))
        FROM (SELECT *, unnest([1, 2, 3, 5, 10]) AS span FROM label_days)
        JOIN events ON event_day BETWEEN label_day - span + 1 AND label_day GROUP BY 1, 2""",
    )
    expected_by_window = {
        row[:2]: row[2:] for row in zip(*exact_counts.to_pydict().values())
    }
    rows = profiles.approx_candidate_volume(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == 90
    for row in rows:
        event_count, *distinct_counts = expected_by_window.get(row[:2], [0] * 5)
        assert row.event_count == event_count
        assert list(row[3:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2 if event_count else 0
        )
