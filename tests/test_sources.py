"""Tests for the store, keyed tables, scratch storage and file readers."""

import json
import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from applytics.operators.joins import lookup
from applytics.operators.naming import Standardizer
from applytics.plans import loading, names
from applytics.sources import name_lists, scratch
from applytics.sources.keyed import MAX_PARTITIONS, KeyedTable
from applytics.sources.store import Append, ConcurrentWriteError, Replace, Store
from tests.support import make_df, record, measure_shuffle_bytes, collect_sorted_tuples


def make_range_df(spark, start, end, label="old"):
    return spark.range(start, end, numPartitions=1).selectExpr(
        "id", f"'{label}' AS label"
    )


def test_commit_is_atomic_when_a_write_fails(spark, store):
    store.commit(Replace("good", make_range_df(spark, 0, 2)))
    with pytest.raises(Exception, match="broken row"):
        store.commit(
            Replace("good", make_range_df(spark, 5, 9)),
            Append("bad", spark.sql("SELECT string(raise_error('broken row')) x")),
        )
    reopened_store = Store(spark, store.path)
    assert collect_sorted_tuples(reopened_store.read("good"), "id") == [(0,), (1,)]
    assert "bad" not in reopened_store


def test_reader_snapshot_is_isolated_from_replace_and_drop(spark, store):
    store.commit(Replace("rows", make_range_df(spark, 0, 2)))
    snapshot = Store(spark, store.path)
    store.commit(Replace("rows", make_range_df(spark, 0, 5)))
    store.drop("rows")
    assert snapshot.read("rows").count() == 2
    assert "rows" not in Store(spark, store.path)


def test_concurrent_commit_from_stale_version_is_rejected(spark, store):
    concurrent_store = Store(spark, store.path)
    store.commit(Append("rows", make_range_df(spark, 0, 2)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.commit(Append("rows", make_range_df(spark, 0, 9)))
    assert Store(spark, store.path).read("rows").count() == 2


@pytest.fixture
def keyed(spark, store):
    """Return a keyed table with ids 0 to 39 in five range partitions."""
    store.create("rows", "id long, label string")
    table = KeyedTable(store, "rows", ["id"], range_bits=3)
    store.commit(table.appending(make_range_df(spark, 0, 40)))
    return table


def test_append_resolves_columns_by_name_and_skips_existing_keys(spark, store, keyed):
    written = store.commit(
        keyed.appending_new(make_range_df(spark, 39, 41, "new").select("label", "id"))
    )
    assert collect_sorted_tuples(keyed.read(written["rows"])) == [(40, "new")]
    assert collect_sorted_tuples(keyed.read()) == [
        *((n, "old") for n in range(40)),
        (40, "new"),
    ]


def test_small_batch_join_uses_partition_pruning(spark, keyed, capsys):
    assert collect_sorted_tuples(keyed.around(make_range_df(spark, 17, 19)), "id") == [
        (n,) for n in range(16, 24)
    ]
    for build_change in (keyed.appending_new, keyed.merging):
        build_change(make_range_df(spark, 17, 19)).rows.explain()
        assert re.search(
            r"PartitionFilters: \[[^]]*\(id_range#\d+ = 2\)", capsys.readouterr().out
        )


def test_small_batch_lists_only_affected_partitions(spark, store, keyed, monkeypatch):
    listed_paths, original_read = [], store.read

    def spy_read(dataset, paths=None):
        listed_paths.extend(store.paths(dataset) if paths is None else paths)
        return original_read(dataset, paths)

    monkeypatch.setattr(store, "read", spy_read)
    for build_change in (keyed.appending_new, keyed.merging):
        store.commit(
            build_change(
                make_range_df(spark, 17, 19, "new").union(
                    make_range_df(spark, 99, 100, "new")
                )
            )
        )
    assert {path.rpartition("=")[2] for path in listed_paths} == {"2", "12"}
    assert (
        collect_sorted_tuples(keyed.read().filter("label = 'new'"), "id")
        == [(17,), (18,), (99,)]
        and keyed.read().count() == 41
    )


def test_quarantine_write_uses_partition_pruning(spark, store, capsys):
    def build_quarantine_change(*post_ids):
        invalid_records = [record(1, post_id, gpa="high") for post_id in post_ids]
        return loading.quarantine_records(
            make_df(spark, "raw_records", invalid_records), store
        )

    large_id = 5 << 22
    store.commit(build_quarantine_change(None, 1, large_id))
    build_quarantine_change(large_id, large_id + 1).rows.explain()
    assert re.search(
        r"PartitionFilters: \[[^]]*\(id_range#\d+ = 5\)", capsys.readouterr().out
    )
    for post_ids in ((large_id, large_id + 1), (None,)):
        store.commit(build_quarantine_change(*post_ids))
    assert collect_sorted_tuples(store.read("rejected_records"), "id") == [
        (None,),
        (1,),
        (large_id,),
        (large_id + 1,),
    ]


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_merge_rewrites_only_affected_partitions(
    spark, store, keyed, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    store.commit(keyed.appending(make_range_df(spark, 41, 42)))
    partitions_before = store.partitions("rows")
    store.commit(keyed.merging(make_range_df(spark, 38, 41, "new")))
    assert collect_sorted_tuples(keyed.read()) == [
        (n, "new" if 38 <= n < 41 else "old") for n in range(42)
    ]
    assert [
        partition_id
        for partition_id, path in store.partitions("rows")
        if (partition_id, path) not in partitions_before
    ] == [4, 5]


def test_first_merge_partitions_shared_table_and_wraps_out_of_range_ids(
    spark, store, tmp_path
):
    make_range_df(spark, -1, 2).write.parquet(str(tmp_path / "input"))
    store.create("rows", "id long, label string", [str(tmp_path / "input")])
    table = KeyedTable(store, "rows", ["id"])
    store.commit(table.merging(make_range_df(spark, 2**62, 2**62 + 1, "far")))
    assert collect_sorted_tuples(table.read()) == [
        (-1, "old"),
        (0, "old"),
        (1, "old"),
        (2**62, "far"),
    ]
    assert [partition_id for partition_id, _ in store.partitions("rows")] == [
        0,
        MAX_PARTITIONS - 1,
    ]


@pytest.mark.parametrize("is_shared", [True, False])
def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, store, tmp_path, as_if_large, is_shared
):
    make_range_df(spark, 0, 2000, "x" * 500).write.parquet(str(tmp_path / "input"))
    store.create("rows", "id long, label string", [str(tmp_path / "input")])
    table = KeyedTable(store, "rows", ["id"], range_bits=10)
    if not is_shared:
        store.commit(table.replacing(table.read()))
    store.commit(merge := table.merging(make_range_df(spark, 1020, 1030, "new")))
    assert measure_shuffle_bytes(merge.rows) < 50 * 500
    assert collect_sorted_tuples(table.read()) == [
        (n, "new" if 1020 <= n < 1030 else "x" * 500) for n in range(2000)
    ]


def test_merge_into_unsorted_shared_table_writes_one_file_per_partition(
    spark, store, tmp_path, configure
):
    make_range_df(spark, 0, 1024).repartition(16).write.parquet(str(tmp_path / "input"))
    configure({"spark.sql.files.minPartitionNum": "16"})
    store.create("rows", "id long, label string", [str(tmp_path / "input")])
    table = KeyedTable(store, "rows", ["id"], range_bits=6)
    store.commit(table.merging(make_range_df(spark, 0, 1, "new")))
    assert len(table.read().inputFiles()) == 16 and table.read().count() == 1024


def test_backfill_rewrites_affected_partitions_without_shuffle(
    spark, store, awkward_tables, as_if_large, monkeypatch
):
    standardized_names = dict(
        llm_generated_program="Art", llm_generated_university="Somewhere"
    )
    records = [
        record(1, 1, program="law"),
        record(2, 2, **standardized_names),
        record(3, 10**9, **standardized_names),
    ]
    loading.append_new_posts(make_df(spark, "raw_records", records), store)
    partitions_before = store.partitions("applicants")
    shuffle_bytes = []
    original_commit = store.commit
    monkeypatch.setattr(
        store,
        "commit",
        lambda change: shuffle_bytes.append(measure_shuffle_bytes(change.rows))
        or original_commit(change),
    )
    [(_, program, *_)] = collect_sorted_tuples(
        names.backfill(store, Standardizer.read(spark, awkward_tables.folder))
    )
    programs = collect_sorted_tuples(
        store.read("applicants"), "p_id", "llm_generated_program"
    )
    assert programs == [(1, program), (2, "Art"), (10**9, "Art")] and program != "None"
    assert shuffle_bytes == [0] and [
        partition in partitions_before for partition in store.partitions("applicants")
    ] == [False, True]


def test_store_reopens_at_latest_version(spark, store):
    for step in range(10):
        store.commit(progress={"job": step})
        reopened_store = Store(spark, store.path)
        assert reopened_store.has_reached(
            "job", step
        ) and not reopened_store.has_reached("job", step + 1)


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope():
        file = Path(
            scratch.materialize(make_range_df(spark, 0, 2))
            .inputFiles()[0]
            .removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.exists()


def test_retained_scratch_table_outlives_scope_until_released(spark):
    with scratch.scratch_scope() as retain:
        df = retain(scratch.materialize(make_range_df(spark, 0, 2)))
    file = Path(df.inputFiles()[0].removeprefix("file://"))
    scratch.release(spark.read.parquet(str(file)))
    assert file.exists()
    scratch.release(df)
    assert not file.exists()


def test_scratch_root_falls_back_to_warehouse_unless_node_local_on_cluster():
    def make_fake_session(master, warehouse_dir):
        context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert (
        scratch.get_scratch_root(make_fake_session("yarn", "hdfs://x/tables/"))
        == "hdfs://x/tables/applytics-scratch"
    )
    assert (
        scratch.get_scratch_root(make_fake_session("local[2]", "file:/tables"))
        == "file:/tables/applytics-scratch"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(make_fake_session("yarn", "file:/tables"))


def test_table_with_large_uncompressed_size_is_not_broadcast(spark, capsys):
    df = scratch.materialize(
        spark.range(30_000).selectExpr("id", "repeat('Valley College ', 100) AS name")
    )
    assert scratch.stored_bytes(df) < 1 << 20
    assert scratch.is_broadcastable(df.select("id")) and not scratch.is_broadcastable(
        df
    )
    lookup(spark.range(9), df, ["id"], spread_by="id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_missing_name_list_is_read_as_empty(spark, tmp_path):
    assert name_lists.read_name_lists(spark, str(tmp_path)).isEmpty()
    (tmp_path / "program.txt").write_text("Études\n", encoding="utf-8")
    assert collect_sorted_tuples(name_lists.read_name_lists(spark, str(tmp_path))) == [
        ("program", "Études")
    ]
