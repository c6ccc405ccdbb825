"""Tests for catalog datasets: publishing, views, row counts, and which files are modified."""

import logging
from pathlib import Path

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from stagewright import Dataset, Stage, TableSpec, files, publish_actual_views
from stagewright.plans.inventory import count_relation_rows, count_rows_with_cursor
from stagewright.star import DICT1
from stagewright.stores import locations
from stagewright.stores.base import Bucketing
from tests.support import assert_rows_equal, day

ITEMS = TableSpec("items", key=("id",))


def read_file_contents(folder) -> dict[Path, bytes]:
    root = Path(str(folder).removeprefix("file:"))
    return {path: path.read_bytes() for path in root.rglob("*") if path.is_file()}


def test_draft_is_hidden_until_published_and_existing_readers_keep_snapshot(
    dataset, frame
):
    dataset.replace("items", frame([(1,)], "id long"))
    snapshot_df = dataset.read("items")
    draft = dataset.draft(
        "items", dataset.read("items").withColumn("id", col("id") + 1)
    )
    assert_rows_equal(dataset.read("items"), [(1,)])
    assert dataset.unused_folders() == [draft.location]
    dataset.publish(draft)
    assert_rows_equal(dataset.read("items"), [(2,)])
    assert_rows_equal(snapshot_df, [(1,)])


def test_replace_allows_schema_change_and_preserves_table_comment(
    spark, dataset, frame
):
    dataset.declare("items", DICT1.schema, "it's \\ quoted")
    dataset.replace(
        "items", frame([("x", [1])], "dict_id string, `odd.name` array<int>")
    )
    dataset.append("items", frame([([2],)], "`odd.name` array<int>"))
    assert_rows_equal(dataset.read("items"), [("x", [1]), (None, [2])])
    assert (
        spark.catalog.getTable(dataset.qualified("items")).description
        == "it's \\ quoted"
    )


@pytest.mark.parametrize("change", ["append", "replace", "clear", "recreate"])
def test_attached_files_are_never_changed(dataset, frame, tmp_path, change):
    df = frame([(1,)], "id long")
    folder = tmp_path / "it's a folder"
    df.write.parquet(str(folder))
    contents_before = read_file_contents(folder)
    dataset.attach("items", str(folder), df.schema)
    getattr(dataset, change)(
        *(("items", df) if change in ("append", "replace") else ())
    )
    assert read_file_contents(folder) == contents_before
    expected = {"append": [2], "replace": [1], "clear": [0], "recreate": []}[change]
    assert [table.count() for table in dataset.scan().values()] == expected


@pytest.mark.parametrize(("folder", "shared"), [("plain", True), ("with,comma", False)])
def test_append_reuses_attached_files_or_falls_back_to_copying(
    dataset, frame, tmp_path, folder, shared
):
    frame([(1,)], "id long").write.parquet(str(tmp_path / folder))
    dataset.attach("items", str(tmp_path / folder), frame([], "id long").schema)
    for key in (2, 3):
        dataset.append("items", frame([(key, "x")], "id long, added string"))
    assert_rows_equal(dataset.read("items"), [(1, None), (2, "x"), (3, "x")])
    assert any(folder in path for path in dataset.read("items").inputFiles()) == shared
    assert not any(
        read_file_contents(unused_folder) for unused_folder in dataset.unused_folders()
    )


def test_location_join_requires_same_filesystem():
    parts = ["hdfs://host:8020/in/t", "hdfs://host:8020/out/t"]
    assert locations.join(parts) == "hdfs://host:8020/{in/t,out/t}"
    assert locations.split(locations.join(parts)) == parts
    assert locations.join(["hdfs://host/t", "hdfs://other/t"]) is None


@hypothesis.given(st.lists(st.sets(st.integers(0, 59), min_size=1), max_size=4))
@hypothesis.settings(deadline=None)
def test_location_covers_exactly_the_remaining_files(drop_batches):
    paths = [
        f"file:/t/v{n % 3}/{'load-a/' * (n % 2)}part-{n * 7:05}.parquet"
        for n in range(60)
    ]
    parts, remaining = ["file:/t/v0", "file:/t/v1", "file:/t/v2"], set(paths)
    for indices in drop_batches:
        dropped = remaining & {paths[i] for i in indices}
        parts, remaining = (
            locations.without(parts, remaining, dropped),
            remaining - dropped,
        )
        assert {
            path for path in paths if any(locations.covers_path(p, path) for p in parts)
        } == remaining
        assert locations.split(locations.join([*parts, "file:/t/v3"])) == [
            *parts,
            "file:/t/v3",
        ]


def test_location_stays_short_after_dropping_one_of_many_files():
    paths = [f"s3a://bucket/t/part-{i:05}-a1b2.parquet" for i in range(50_000)]
    assert (
        len(locations.join(locations.without(["s3a://bucket/t"], paths, paths[:1])))
        < 250
    )


def make_ranked_df(spark, *bounds: int, rank: int = 0, n_files: int = 1):
    return spark.range(*bounds, 1, n_files).withColumn("rank", lit(rank))


@pytest.mark.parametrize(
    "bucketing", [None, Bucketing(12, ("id",))], ids=["ranges", "buckets"]
)
def test_upsert_preserves_files_without_matching_keys(
    spark, dataset, no_broadcast, bucketing
):
    dataset.declare("items", make_ranked_df(spark, 0, 0).schema, bucketing=bucketing)
    dataset.replace("items", make_ranked_df(spark, 0, 1200, n_files=12))
    files_before = set(dataset.read("items").inputFiles())
    for key in (250, 5000):
        reopened = dataset.reopened()
        update_df = make_ranked_df(spark, key, key + 1, rank=1)
        reopened.publish(reopened.draft_upsert("items", update_df, ["id"]))
        assert len(files_before - set(dataset.read("items").inputFiles())) == 1
    dataset.append("items", make_ranked_df(spark, 6000, 6001))
    expected = [(key, int(key in (250, 5000))) for key in (*range(1200), 5000, 6000)]
    assert_rows_equal(spark.table(dataset.qualified("items")), expected)


def test_upsert_clusters_rows_by_key(spark, dataset, settings, no_broadcast):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    dataset.replace("items", make_ranked_df(spark, 0, 800).repartition(8))
    for rank in (1, 2):
        files_before = set(dataset.read("items").inputFiles())
        dataset.publish(
            dataset.draft_upsert(
                "items", make_ranked_df(spark, 0, 60, rank=rank), ["id"]
            )
        )
    assert (
        len(files_before) == 8
        and len(files_before - set(dataset.read("items").inputFiles())) == 1
    )
    assert_rows_equal(
        dataset.read("items").groupBy("rank").count(), [(0, 740), (2, 60)]
    )


def test_small_folders_are_compacted_before_location_exceeds_max_length(
    spark, monkeypatch
):
    dataset = Dataset.scratch(spark, "test", versions_kept=1)
    monkeypatch.setattr(locations, "MAX_LENGTH", len(dataset.root) + 130)
    dataset.replace("items", make_ranked_df(spark, 0, 100, n_files=6))
    base_files = set(dataset.read("items").inputFiles())
    for key in range(100, 105):
        dataset.publish(
            dataset.draft_upsert("items", make_ranked_df(spark, key, key + 1), ["id"])
        )
    assert_rows_equal(dataset.read("items"), make_ranked_df(spark, 0, 105))
    assert (
        base_files < set(dataset.read("items").inputFiles())
        and dataset.unused_folders() == []
    )
    assert len(files.list_names(spark, f"{dataset.root}/items")) <= 3


def test_append_and_upsert_write_in_place_when_root_contains_space(
    spark, frame, tmp_path
):
    dataset = Dataset(spark, "spaced", str(tmp_path / "a root")).create()
    for key in range(3):
        dataset.append("items", frame([(key,)], "id long"))
    dataset.publish(dataset.draft_upsert("items", frame([(1,)], "id int"), ["id"]))
    assert_rows_equal(dataset.read("items"), [(0,), (1,), (2,)])
    assert dataset.unused_folders() == []


def test_cleanup_removes_only_versions_from_current_run(spark, frame):
    previous_run = Dataset.scratch(spark, "test", versions_kept=2)
    previous_run.replace("items", frame([(0,)], "id long"))
    contents_before = read_file_contents(previous_run.root)
    dataset = previous_run.reopened()
    for key in range(1, 5):
        dataset.replace("items", frame([(key,)], "id long"))
    assert_rows_equal(spark.read.parquet(*dataset.unused_folders()), [(0,), (3,)])
    dataset.recreate()
    assert contents_before.items() <= read_file_contents(dataset.root).items()


def test_recreate_does_not_drop_managed_table(dataset, frame):
    frame([(1,)], "id long").write.saveAsTable(dataset.qualified("theirs"))
    with pytest.raises(ValueError, match="managed"):
        dataset.recreate()
    assert dataset.read("theirs").count() == 1


def test_loads_are_visible_in_externally_created_table(spark, stage, frame):
    table_name = stage.store.qualified("items")
    folder = f"{stage.store.root}/items/theirs"
    spark.sql(
        f"CREATE TABLE {table_name} (id long, load_id string) USING parquet LOCATION '{folder}'"
    )
    for write_mode in ("append", "replace"):
        with stage.begin("full") as load:
            getattr(load, write_mode)(ITEMS, frame([(1,)], "id long"))
        assert_rows_equal(spark.table(table_name), [(1, load.id)])


def test_recovery_preserves_changes_made_after_committed_load(stage, frame):
    df = frame([(1,)], "id long")
    other_table = TableSpec("other")
    with stage.begin("full") as load:
        load.replace(ITEMS, df)
        load.replace(other_table, df)
    stage.store.append("items", df.withColumn("added", lit(2)))
    stage.store.drop_table("other")
    Stage(stage.store.reopened()).recover()
    assert "added" in stage.rows(ITEMS).columns and not stage.has(other_table)


def test_views_require_ledger(stage, frame, caplog):
    stage.store.replace("items", frame([(1, "x")], "id long, load_id string"))
    with caplog.at_level(logging.WARNING):
        assert publish_actual_views(stage, [ITEMS]) == []
    assert "no ledger" in caplog.text and stage.store.views() == []


def test_view_reflects_later_loads_upserts_and_schema_changes(spark, stage, frame):
    with stage.begin("full") as first_load:
        first_load.append(ITEMS, frame([(1, "a"), (2, "b")], "id long, text string"))
    assert publish_actual_views(stage, [ITEMS, DICT1], include=["other"]) == []
    assert publish_actual_views(stage, [ITEMS, DICT1]) == ["items_a"]
    assert spark.catalog.getTable(stage.store.qualified("items_a")).description

    second_load = stage.begin("full")
    second_load.append(ITEMS, frame([(1, "c", 5)], "id long, text string, size int"))
    assert_rows_equal(
        stage.store.read("items_a").drop("load_id"), [(1, "a", None), (2, "b", None)]
    )
    second_load.commit()
    assert_rows_equal(
        stage.store.read("items_a").drop("load_id"), [(1, "c", 5), (2, "b", None)]
    )
    with stage.begin("full") as third_load:
        third_load.upsert(ITEMS, frame([(2, "d")], "id long, text string"))
    assert_rows_equal(
        stage.store.read("items_a").drop("load_id"), [(1, "c", 5), (2, "d", None)]
    )


def test_view_reverts_when_load_is_rolled_back(stage, frame):
    for rows in ([(1, "old")], [(1, "new"), (2, "new")]):
        with stage.begin("full") as load:
            load.append(ITEMS, frame(rows, "id long, text string"))
    [view] = publish_actual_views(stage, [ITEMS])
    stored_files = sorted(stage.rows(ITEMS).inputFiles())
    assert stage.ledger.withdraw_newest(1) == [load.id]
    assert_rows_equal(stage.store.read(view).drop("load_id"), [(1, "old")])
    assert sorted(stage.rows(ITEMS).inputFiles()) == stored_files


def test_clear_preserves_definitions_and_other_datasets(stage, dataset, frame):
    df = frame([(1,)], "id long")
    dataset.replace("items", df)
    with stage.begin("full") as load:
        load.append(ITEMS, df)
    publish_actual_views(stage, [ITEMS])
    for _ in range(2):
        stage.store.clear()
        expected = [
            ("items", False, 0),
            ("stage_loads", False, 0),
            ("items_a", True, 0),
        ]
        assert_rows_equal(count_relation_rows(stage.store), expected)
    assert dataset.read("items").count() == 1


def test_row_counts_support_include_list_and_excluding_views(dataset, frame):
    timestamped_df = frame([(1, day(1)), (2, None)], "id long, modified timestamp_ntz")
    timestamped_df.createOrReplaceTempView("not_in_the_dataset")
    dataset.replace("stamped", timestamped_df)
    dataset.replace("plain", timestamped_df.select("id").limit(0))
    dataset.create_view("shown", f"SELECT * FROM {dataset.qualified('stamped')}")
    table_counts = [("stamped", False, 2), ("plain", False, 0)]
    assert_rows_equal(
        count_relation_rows(dataset, []), [*table_counts, ("shown", True, 2)]
    )
    assert_rows_equal(count_relation_rows(dataset, include_views=False), table_counts)
    assert_rows_equal(
        count_relation_rows(dataset, ["shown", "unknown"]), [("shown", True, 2)]
    )
    assert_rows_equal(count_relation_rows(dataset, ["unknown"]), [])
    assert_rows_equal(count_rows_with_cursor(dataset), [("stamped", 1, 2)])
    assert_rows_equal(count_rows_with_cursor(dataset, ["plain", "shown"]), [])


def test_checkpoints_are_written_to_shared_dir_and_cleaned_up(spark, frame):
    checkpoint_dir = files.qualify_path(spark, files.get_checkpoint_dir(spark))
    with files.CheckpointStore() as checkpoint:
        [checkpoint_file] = checkpoint(
            frame([(1,)], "id long").coalesce(1)
        ).inputFiles()
        path = Path(files.qualify_path(spark, checkpoint_file).removeprefix("file:"))
        assert (
            files.qualify_path(spark, checkpoint_file).startswith(f"{checkpoint_dir}/")
            and path.exists()
        )
    assert not path.exists()
