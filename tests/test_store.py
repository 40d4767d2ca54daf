import shutil
from contextlib import suppress
from functools import partial
from pathlib import Path
from threading import Barrier

import pytest

from tests.support import assert_rows_equal, get_input_folder, create_df
from tillhouse.runtime import run_concurrently
from tillhouse.sources import store as store_module
from tillhouse.sources.store import ConcurrentWriteError, MissingTableError, Store
from tillhouse.sources.tables import Table

NOTES = Table("notes", "id bigint, text string", key=("id",))
PARTITIONED_TABLE = Table("other", "year int, id bigint", partition_by=("year",))


def create_notes_df(spark, *rows):
    return create_df(spark, NOTES, rows)


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = Store(spark, tmp_path)
    writer.replace(NOTES, create_notes_df(spark, (1, "old")))
    writer.commit()
    writer.replace(NOTES, create_notes_df(spark, (2, "new")))
    writer.replace(
        PARTITIONED_TABLE, create_df(spark, PARTITIONED_TABLE, [(2024, 1), (None, 2)])
    )

    snapshot_reader = Store(spark, tmp_path)
    writer.commit()
    assert PARTITIONED_TABLE not in snapshot_reader
    assert_rows_equal(snapshot_reader.read(NOTES), [(1, "old")])
    assert_rows_equal(Store(spark, tmp_path).read(NOTES), [(2, "new")])
    assert_rows_equal(
        Store(spark, tmp_path).read(PARTITIONED_TABLE), [(2024, 1), (None, 2)]
    )


def test_replaced_and_uncommitted_folders_are_listed_as_unused(spark, tmp_path):
    store = Store(spark, tmp_path)
    replaced_folder = get_input_folder(
        store.replace(NOTES, create_notes_df(spark, (1, "old")))
    )
    for write in (store.replace, store.append, store.upsert):
        write(NOTES, create_notes_df(spark, (2, "new")))
    store.commit()
    uncommitted_folder = get_input_folder(
        store.replace(NOTES, create_notes_df(spark, (3, "never published")))
    )
    assert set(Store(spark, tmp_path).unused_folders()) == {
        f"file:{replaced_folder}",
        f"file:{uncommitted_folder}",
    }


def test_exactly_one_concurrent_commit_succeeds(spark, tmp_path):
    def try_commit(store):
        barrier.wait()
        with suppress(ConcurrentWriteError):
            store.commit()
            return store.marks

    barrier = Barrier(6)
    for _ in range(10):
        stores = [Store(spark, tmp_path) for _ in range(barrier.parties)]
        for writer_id, store in enumerate(stores):
            store.marks["by"] = str(writer_id)
        results = run_concurrently(
            spark, [partial(try_commit, store) for store in stores]
        )
        assert [marks for marks in results if marks] == [Store(spark, tmp_path).marks]


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(20):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit()


def test_missing_table_raises_unless_missing_ok(spark, tmp_path):
    store = Store(spark, tmp_path)
    with pytest.raises(MissingTableError):
        store.read(NOTES)
    with pytest.raises(MissingTableError):
        store.link(NOTES, str(tmp_path / "mistyped"))
    empty_df = store.read(NOTES, missing_ok=True)
    assert empty_df.isEmpty() and empty_df.dtypes == [
        ("id", "bigint"),
        ("text", "string"),
    ]


def test_appends_are_compacted_without_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 3)
    for note_id in range(11):
        store = Store(spark, tmp_path)
        store.append(NOTES, create_notes_df(spark, (note_id, "x")))
        store.commit()
    stored_df = Store(spark, tmp_path).read(NOTES)
    assert_rows_equal(stored_df, [(note_id, "x") for note_id in range(11)])
    assert len({Path(file).parent for file in stored_df.inputFiles()}) == 3


def test_upserts_and_deletes_apply_in_order_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 3)
    expected = {}
    for step in range(8):
        upserts = {step % 4: f"step {step}", 10 + step: None}
        deleted_id = (step + 2) % 4
        store = Store(spark, tmp_path)
        store.upsert(
            NOTES,
            create_notes_df(spark, *upserts.items()),
            create_notes_df(spark, (deleted_id, None)),
        )
        store.commit()
        expected.update(upserts)
        expected.pop(deleted_id, None)
        assert_rows_equal(Store(spark, tmp_path).read(NOTES), expected.items())


def test_lookup_returns_matching_rows_across_write_modes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "COMPACT_AFTER", 2)
    table = Table("notes", NOTES.schema, key=("id",), looked_up_by="text")
    store = Store(spark, tmp_path)
    store.replace(
        table, create_notes_df(spark, (1, "a"), (2, "b"), (3, None), (4, "a"))
    )
    for note_id in (5, 6, 7):
        store.append(table, create_notes_df(spark, (note_id, "a")))
    store.upsert(
        table,
        create_notes_df(spark, (2, "a")),
        deleted=create_notes_df(spark, (4, None)),
    )
    matched_df = store.read(table, near=create_notes_df(spark, (0, "a"), (0, None)))
    assert_rows_equal(
        matched_df, [(1, "a"), (2, "a"), (3, None), (5, "a"), (6, "a"), (7, "a")]
    )


def test_last_id_is_updated_across_write_modes(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.replace(NOTES, create_notes_df(spark))
    assert store.last_id(NOTES) == 0
    store.append(NOTES, create_notes_df(spark, (-7, "x")))
    assert store.last_id(NOTES) == -7
    store.append(NOTES, create_notes_df(spark, (8, "x")), last_id=8)
    store.upsert(NOTES, create_notes_df(spark, (9, "x")))
    assert store.last_id(NOTES) == 9


def test_linked_files_are_not_modified_and_store_is_relocatable(spark, tmp_path):
    export_path = tmp_path / "an export"
    create_notes_df(spark, (1, "old")).write.parquet(str(export_path))
    original_contents = {file: file.read_bytes() for file in export_path.iterdir()}
    store = Store(spark, tmp_path / "store")
    store.link(NOTES, str(export_path))
    store.upsert(NOTES, create_notes_df(spark, (1, "new")))
    store.append(NOTES, create_notes_df(spark, (2, "more")))
    store.commit()
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    copied_df = Store(spark, tmp_path / "copy").read(NOTES)
    assert_rows_equal(copied_df, [(1, "new"), (2, "more")])
    assert not any("/store/" in file for file in copied_df.inputFiles())
    assert {
        file: file.read_bytes() for file in export_path.iterdir()
    } == original_contents
