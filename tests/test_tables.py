"""Tests that stored table writes are atomic and preserve existing files."""

from pathlib import Path
from unittest import mock

import pytest

from buycast import Settings
from buycast.functions.behavior import BROWSE, BUY
from buycast.plans.samples import build_supervised_set
from buycast.sources.tables import StoredTable
from buycast.sources.workspace import SHARED_FOLDER_CONF, Workspace, get_shared_folder
from tests.shops import december, make_event, write_shop
from tests.support import collect_sorted_rows, interrupt_at_publish


@pytest.fixture
def table(spark, output_dir):
    return StoredTable(spark, output_dir, ["part"])


def make_partitioned_rows(spark, *rows):
    return spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS rows(part, value)"
    )


def test_replace_append_and_read_back(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 1))).replace(
        make_partitioned_rows(spark, (1, 2), (2, 2))
    )
    table.append(make_partitioned_rows(spark, (2, 3)))
    assert collect_sorted_rows(table.read()) == [(1, 2), (2, 2), (2, 3)]
    assert collect_sorted_rows(table.read(after_version=2)) == [(2, 3)]


def test_overwriting_partition_with_no_rows_clears_it(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 1), (2, 1), (12, 1)))
    table.replace_partitions(make_partitioned_rows(spark, (2, 5)), [1, 2])
    assert collect_sorted_rows(table.read()) == [(2, 5), (12, 1)]


def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 1)), {"note": "first"})
    with interrupt_at_publish("output", 2):
        table.append(make_partitioned_rows(spark, (1, 2)), {"note": "second"})
    with pytest.raises(ValueError, match="refused"):
        table.replace(
            make_partitioned_rows(spark, (1, 3)),
            check=mock.Mock(side_effect=ValueError("refused")),
        )
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert table.notes == {"note": "first"}


def test_concurrent_write_conflict_fails_second_commit(spark, table):
    concurrent_writer = StoredTable(spark, table.path, ["part"])
    with pytest.raises(FileExistsError):
        table.replace(
            make_partitioned_rows(spark, (1, 1)),
            check=lambda _: concurrent_writer.replace(
                make_partitioned_rows(spark, (2, 2))
            ),
        )
    assert collect_sorted_rows(table.read()) == [(2, 2)]


def test_replace_preserves_unrelated_files_and_reader_snapshots(
    spark, table, output_dir
):
    Path(output_dir).mkdir()
    Path(output_dir, "keep.txt").write_text("not the table's")
    snapshot_df = table.replace(make_partitioned_rows(spark, (1, 1))).read()
    table.replace(make_partitioned_rows(spark, (1, 2)))
    assert collect_sorted_rows(snapshot_df) == [(1, 1)]
    assert Path(output_dir, "keep.txt").exists()


def test_compacts_only_partitions_exceeding_max_folders(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 0), (2, 0)))
    for value in (1, 2):
        table.append(make_partitioned_rows(spark, (2, value))).compact(max_folders=2)
    assert [folder[:8] for folder in table.folders] == ["write=v1", "write=v4"]
    assert collect_sorted_rows(StoredTable(spark, table.path).read()) == [
        (1, 0),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_ensure_rebuilds_only_when_metadata_changes(spark, table):
    build = mock.Mock(return_value=make_partitioned_rows(spark, (1, 1)))
    table.ensure({"seed": 1}, build).ensure({"seed": 1}, build).ensure(
        {"seed": 2}, build
    )
    assert build.call_count == 2


def test_rerunning_one_label_day_replaces_only_that_day(spark, tmp_path, output_dir):
    events = [make_event(1, 1, BROWSE, 3), make_event(1, 1, BROWSE, 7)]
    build_supervised_set(
        spark, write_shop(tmp_path / "old", behavior_log=events), output_dir
    )
    events += [make_event(1, 1, BUY, 4), make_event(1, 1, BUY, 8)]
    single_day_settings = Settings(
        first_label_day=december(3), last_label_day=december(3)
    )
    data_dir = write_shop(tmp_path / "new", behavior_log=events)
    stored_df = build_supervised_set(spark, data_dir, output_dir, single_day_settings)
    assert collect_sorted_rows(stored_df.select("label_day", "label")) == [
        (december(3), 1),
        (december(7), 0),
    ]


def cluster_session(conf):
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_workspace_uses_configured_shared_folder():
    session = cluster_session({SHARED_FOLDER_CONF: "hdfs:///shared"})
    assert Workspace(session).root.startswith("hdfs:///shared/")
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_CONF):
        get_shared_folder(cluster_session({}))


def test_direct_parquet_read_fails_instead_of_returning_duplicates(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 1))).replace(
        make_partitioned_rows(spark, (1, 1))
    )
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(table.path)


def test_superseded_folders_are_listed_and_earlier_versions_stay_readable(spark, table):
    table.replace(make_partitioned_rows(spark, (1, 1), (2, 1))).replace_partitions(
        make_partitioned_rows(spark, (2, 5)), [2]
    )
    (superseded_folder,) = table.superseded_folders()
    assert "/write=v1-" in superseded_folder and superseded_folder.endswith("/part=2")
    assert collect_sorted_rows(table.read_version(1)) == [(1, 1), (2, 1)]
