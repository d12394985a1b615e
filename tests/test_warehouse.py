"""Tests for warehouse tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from runrate.sources import warehouse as warehouse_module
from runrate.sources.scratch import materialize, materialize_result, scratch_folder
from runrate.sources.tables import literal_table
from runrate.sources.warehouse import Warehouse
from tests.builders import physical_plan, collect_sorted, settings


@pytest.fixture
def pairs(spark):
    return lambda *rows: literal_table(spark, "key string, n int", rows)


def test_reading_missing_table_raises_unless_schema_is_given(warehouse):
    table = warehouse.table("t")
    assert not table.exists()
    assert table.read_or_empty("n int").dtypes == [("n", "int")]
    with pytest.raises(FileNotFoundError):
        table.read()


def test_reader_keeps_snapshot_after_table_is_replaced(warehouse, pairs):
    table = warehouse.table("t")
    snapshot_df = table.replace(pairs(("a", 1)))
    table.replace(pairs(("b", 2)))
    assert collect_sorted(snapshot_df) == [("a", 1)]
    assert collect_sorted(table.read()) == [("b", 2)]
    (superseded_folder,) = table.superseded_folders()
    assert Path(superseded_folder).name == Path(snapshot_df.inputFiles()[0]).parent.name


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(8).selectExpr("id div (id - 7) AS id"), "second")
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert collect_sorted(table.replace(spark.range(1), "second")) == [(0,)]


def test_open_table_sees_commits_from_another_writer(spark, warehouse, pairs):
    reader = warehouse.table("t")
    writer = Warehouse(spark, warehouse.root).table("t")
    writer.append(pairs(("a", 1)), "first")
    assert reader.labels() == ["first"]
    writer.append(pairs(("b", 2)), "second")
    writer.append(pairs(("c", 3)), "third")
    assert reader.read().count() == 3


def test_append_is_idempotent_per_label(warehouse, pairs):
    table = warehouse.table("t")
    table.append(pairs(("a", 1)), "first")
    table.append(pairs(("b", 2)), "second")
    assert collect_sorted(table.append(pairs(("c", 3)), "first")) == [("a", 1)]
    assert collect_sorted(table.read()) == [("a", 1), ("b", 2)]
    assert table.labels() == ["first", "second"]


def test_replace_without_label_clears_previous_labels(warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs(("a", 1)), "first")
    table.replace(pairs(("b", 2)))
    assert table.last_label() is None
    assert collect_sorted(table.replace(pairs(("c", 3)), "first")) == [("c", 3)]


@pytest.mark.parametrize("label", ["../up", "a_b", "a b"])
def test_label_with_invalid_characters_is_rejected(warehouse, pairs, label):
    with pytest.raises(ValueError):
        warehouse.table("t").append(pairs(), label)


def test_patches_upsert_and_delete_all_rows_for_key(spark, warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs(("a", 1), ("a", 2), ("b", 3), ("c", 4), (None, 5)), "base")
    table.patch(pairs(("a", 6), ("d", 7)), ["key"], "first", vacate=pairs((None, 0)))
    table.patch(pairs(("a", 8)), ["key"], "second", vacate=pairs(("b", 0), ("d", 0)))

    reopened_table = Warehouse(spark, warehouse.root).table("t")
    assert collect_sorted(reopened_table.read()) == [("a", 8), ("c", 4)]
    expected_changes = [("a", 6, -1), ("a", 8, 1), ("b", 3, -1), ("d", 7, -1)]
    assert collect_sorted(reopened_table.compare_with("first")) == sorted(
        [*expected_changes, ("c", 4, 0)]
    )
    assert (
        collect_sorted(reopened_table.compare_with("first", changed_only=True))
        == expected_changes
    )
    assert reopened_table.compare_with("second", changed_only=True).isEmpty()


@pytest.mark.parametrize("listing", [(True, True), (True, False), (False, True)])
@pytest.mark.parametrize("broadcast", [True, False])
def test_patch_results_match_with_and_without_key_lists(
    spark, warehouse, pairs, monkeypatch, listing, broadcast
):
    if not broadcast:
        monkeypatch.setattr(warehouse_module, "MAX_PATCH_BYTES", 100)
        monkeypatch.setattr(warehouse_module, "BASE_UNIT_BYTES", 1)
    table = warehouse.table("t")
    table.replace(pairs(("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)), "base")
    batches = {
        "first": (pairs(("a", 5), (None, 6), (None, 6)), pairs()),
        "second": (pairs(("a", 7), ("a", 8)), pairs(("b", 0))),
    }
    for (label, (upserts_df, deletes_df)), lists_keys in zip(batches.items(), listing):
        delete_keys_df = deletes_df.union(upserts_df) if lists_keys else deletes_df
        assert collect_sorted(
            table.patch(upserts_df, ["key"], label, delete_keys_df, lists_keys)
        ) == collect_sorted(upserts_df)

    expected_changes = [("a", 5, -1), ("a", 7, 1), ("a", 8, 1), ("b", 2, -1)]
    for reader in (table, Warehouse(spark, warehouse.root).table("t")):
        assert collect_sorted(reader.read()) == [
            (None, 6),
            (None, 6),
            ("a", 7),
            ("a", 8),
            ("c", 3),
        ]
        assert (
            collect_sorted(reader.compare_with("first", changed_only=True))
            == expected_changes
        )


def test_small_writes_are_compacted(warehouse, pairs, monkeypatch):
    monkeypatch.setattr(warehouse_module, "COMPACTION_INTERVAL", 3)
    table = warehouse.table("t")
    for batch_id, key in enumerate("aba"):
        table.patch(pairs((key, batch_id)), ["key"], f"batch-{batch_id}")

    assert len({Path(file).parent for file in table.read().inputFiles()}) == 1
    assert collect_sorted(table.read()) == [("a", 2), ("b", 1)]
    assert collect_sorted(table.compare_with("batch-1")) == [
        ("a", 0, -1),
        ("a", 2, 1),
        ("b", 1, 0),
    ]
    assert table.labels() == ["batch-0", "batch-1", "batch-2"]


@pytest.mark.parametrize("limit", ["MAX_PATCHES", "MAX_PATCH_BYTES"])
def test_patches_over_limit_are_compacted_regardless_of_base_size(
    warehouse, pairs, monkeypatch, limit
):
    monkeypatch.setattr(warehouse_module, limit, 1)
    table = warehouse.table("t")
    table.replace(pairs(*((str(i), i) for i in range(5000))))
    for key in "01":
        table.patch(pairs((key, -1)), ["key"])
    assert "Join" not in physical_plan(table.read())
    assert collect_sorted(table.read().filter("n < 3")) == [
        ("0", -1),
        ("1", -1),
        ("2", 2),
    ]


def test_reading_patched_table_shuffles_only_patched_keys(spark, warehouse, pairs):
    table = warehouse.table("t")
    table.replace(pairs(("a", 1)))
    table.patch(pairs(("a", 2)), ["key"])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(table.read())
    assert plan.index("BroadcastExchange") < plan.index("Exchange hashpartitioning")


def test_tables_are_registered_as_views(spark, warehouse, pairs):
    warehouse.table("plain").replace(pairs(("a", 1)))
    warehouse.table("audit/nested").replace(pairs(("a", 2)))
    assert warehouse.table_names() == ["audit/nested", "plain"]
    warehouse.register_views()
    assert collect_sorted(
        spark.sql("SELECT * FROM plain JOIN audit_nested USING (key)")
    ) == [("a", 1, 2)]


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_result_deletes_only_its_intermediate_files(spark):
    existing_df = materialize(spark.range(3))
    intermediate_files = []

    def compute():
        doubled_df = materialize(existing_df.union(existing_df))
        intermediate_files.extend(
            Path(urlsplit(file).path) for file in doubled_df.inputFiles()
        )
        return doubled_df.filter("id > 0")

    assert materialize_result(spark, compute).count() == 4
    assert intermediate_files and not any(
        file.parent.exists() for file in intermediate_files
    )
    assert existing_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")
