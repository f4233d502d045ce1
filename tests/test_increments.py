"""Test that overlapping, replayed or interrupted incremental loads match a full rebuild."""

from pathlib import Path
from unittest import mock

import pytest

from buycast import Settings
from buycast.functions.behavior import BROWSE, BUY
from buycast.jobs import JOBS
from buycast.plans import increments
from buycast.sources.inputs import Inputs
from buycast.sources.schemas import BEHAVIOR_UPDATES
from buycast.sources.workspace import InputMismatchError, Workspace
from tests.expected import EXPECTED_SQL
from tests.shops import (
    add_part,
    december,
    make_event,
    make_edge_case_shop,
    make_record,
    write_shop,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    interrupt_at_publish,
)

FINAL_TABLES = {
    "merge_behavior_updates": "merged_log",
    "upsert_daily_pair_counts": "daily_pair_counts",
    "refresh_user_features": "user_rolling_counts",
    "backfill_labels": "backfilled_samples",
}
SLIDING_JOBS = ("refresh_user_features", "backfill_labels")


@pytest.fixture(scope="module")
def early_dir(tmp_path_factory):
    """Write the edge-case dataset with a partial update batch that the full batch overlaps."""
    tables = make_edge_case_shop()
    tables["behavior_updates"] = tables["behavior_updates"][:150]
    return write_shop(tmp_path_factory.mktemp("early"), **tables)


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_overlapping_interrupted_and_replayed_loads_match_full_rebuild(
    spark, name, early_dir, odd_dir, output_dir
):
    job = JOBS[name]
    expected = run_sql(odd_dir, EXPECTED_SQL[name])
    assert_same_rows(
        job(spark, early_dir, output_dir), run_sql(early_dir, EXPECTED_SQL[name])
    )
    with interrupt_at_publish(FINAL_TABLES[name], 3):
        job(spark, odd_dir, output_dir)
    assert_same_rows(job(spark, odd_dir, output_dir), expected)
    assert_same_rows(job(spark, odd_dir, output_dir), expected)


def test_user_rolling_counts_advance_without_new_events(spark, odd_dir, output_dir):
    increments.refresh_user_features(spark, odd_dir, output_dir, Settings(december(17)))
    refreshed_df = increments.refresh_user_features(spark, odd_dir, output_dir)
    assert_same_rows(
        refreshed_df, run_sql(odd_dir, EXPECTED_SQL["refresh_user_features"])
    )


def test_merge_writes_only_partitions_with_new_events(spark, odd_dir, output_dir):
    increments.merge_behavior_updates(spark, odd_dir, output_dir)
    folders = Workspace(spark, output_dir).table("merged_log").folders
    written_partitions = {
        Path(folder).name for folder in folders if not folder.startswith("write=v1-")
    }
    log_day = make_edge_case_shop()["behavior_log"][0][-1].date()
    expected_days = {*map(december, (3, 6, 17, 18, 19, 20)), log_day}
    assert written_partitions == {f"event_day={day}" for day in expected_days}


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_next_day_run_matches_full_rebuild_without_rereading_log(
    spark, name, early_dir, odd_dir, output_dir
):
    job = JOBS[name]
    next_day_kwargs = (
        {"settings": Settings(december(20))} if name in SLIDING_JOBS else {}
    )
    job(spark, early_dir, output_dir)
    with mock.patch.object(
        Inputs, "read", autospec=True, side_effect=Inputs.read
    ) as read_spy:
        result = collect_sorted_rows(job(spark, odd_dir, output_dir, **next_day_kwargs))
    assert [call.args[1] for call in read_spy.call_args_list] == [BEHAVIOR_UPDATES]
    assert result == collect_sorted_rows(job(spark, odd_dir, **next_day_kwargs))


@pytest.mark.parametrize("name", FINAL_TABLES)
def test_rejects_different_log_of_same_size(spark, name, tmp_path, output_dir):
    original_dir, other_dir = (
        write_shop(tmp_path / str(n), behavior_log=[make_event(n, 1, BROWSE, 9)])
        for n in (1, 2)
    )
    increments.merge_behavior_updates(spark, original_dir, output_dir)
    with pytest.raises(InputMismatchError, match="behavior_log"):
        JOBS[name](spark, other_dir, output_dir)


@pytest.mark.parametrize("name", SLIDING_JOBS)
def test_changing_crawler_rule_rebuilds_table(spark, name, odd_dir, output_dir):
    JOBS[name](spark, odd_dir, output_dir, Settings(browse_limit=130, buy_limit=70))
    assert_same_rows(
        JOBS[name](spark, odd_dir, output_dir), run_sql(odd_dir, EXPECTED_SQL[name])
    )


@pytest.mark.parametrize(
    ("name", "new_day", "reached_by_late_buy"),
    [("refresh_user_features", 19, range(5, 15)), ("backfill_labels", 18, (4, 5))],
)
def test_incremental_load_writes_only_affected_rows(
    spark, name, new_day, reached_by_late_buy, tmp_path, output_dir
):
    log = [
        make_event(user_id, 1, BROWSE, day)
        for user_id in (1, 2)
        for day in range(1, 19)
    ]
    updates = [make_record(1, make_event(1, 1, BUY, 19))]
    data_dir = write_shop(tmp_path / "data", behavior_log=log, behavior_updates=updates)
    table = Workspace(spark, output_dir).table(FINAL_TABLES[name])
    JOBS[name](spark, data_dir, output_dir)
    assert {row.label_day for row in table.read(after_version=1).collect()} == {
        december(new_day)
    }
    add_part(data_dir, "behavior_updates", [make_record(2, make_event(2, 1, BUY, 5))])
    assert_same_rows(
        JOBS[name](spark, data_dir, output_dir), run_sql(data_dir, EXPECTED_SQL[name])
    )
    written_rows = collect_sorted_rows(
        table.read(after_version=2).select("user_id", "label_day")
    )
    assert written_rows == [(2, december(day)) for day in reached_by_late_buy]
