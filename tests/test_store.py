"""Tests for stored tables and the shared scratch directory for intermediate data."""

import re
import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote

import pytest

from studyfacts import scratch
from studyfacts.functions import sql
from studyfacts.operators.checks import IntegrityError
from studyfacts.operators.rows import create_small_dataframe
from studyfacts.plans import ingest
from studyfacts.sources import buckets, folders
from studyfacts.sources.buckets import Bucketing, get_bucket_count
from studyfacts.sources.store import Store, Table
from tests.support import get_query_plan, record, collect_sorted_tuples


@pytest.fixture(params=[Bucketing(), Bucketing("k", 4)], ids=["plain", "keyed"])
def table(spark, store_dir, request):
    return Table(spark, store_dir, request.param)


@pytest.fixture
def keyed(spark, tmp_path):
    return Table(spark, str(tmp_path / "an odd %20 name"), Bucketing("k", 16))


@pytest.fixture
def of(spark):
    return lambda *values: create_small_dataframe(spark, values, "k string, v int")


@pytest.fixture
def many(spark):
    return spark.range(0, 400, 1, 4).selectExpr("string(id) AS k", "0 AS v")


def get_input_files(df) -> set[str]:
    return {
        unquote(path).removeprefix("file://")
        for (path,) in collect_sorted_tuples(
            df.selectExpr("input_file_name()").distinct()
        )
    }


def test_appends_and_upserts_apply_in_order(spark, keyed, of):
    assert keyed.upsert(of(("a", 1), ("b", 1), ("b", 2))) == (3, 0)
    assert keyed.upsert(of(("b", 3), ("c", 3), ("c", 4))) == (1, 2)
    snapshot_df = keyed.append(of(("d", 5)))
    assert keyed.upsert(of(("d", 6))) == (0, 1)
    assert keyed.upsert(of()) == (0, 0)
    assert collect_sorted_tuples(Table(spark, keyed.path).read()) == [
        ("a", 1),
        ("b", 3),
        ("c", 3),
        ("c", 4),
        ("d", 6),
    ]
    assert collect_sorted_tuples(snapshot_df)[-1] == ("d", 5)


def test_upsert_reads_and_rewrites_only_affected_buckets(keyed, many, of):
    files_before = get_input_files(keyed.replace(many))
    (affected_file,) = get_input_files(keyed.read().filter("k = '7'"))
    # Temporarily corrupt the other files so that any attempt to read them fails.
    original_contents = {
        Path(file): Path(file).read_bytes() for file in files_before - {affected_file}
    }
    for path in original_contents:
        path.write_bytes(b"junk")
    keyed.upsert(of(("7", 1)), audit=lambda df: df.count())
    assert collect_sorted_tuples(keyed.lookup(of(("7", 0)).select("k"))) == [("7", 1)]
    for path, content in original_contents.items():
        path.write_bytes(content)

    files_after = get_input_files(keyed.read())
    assert len(files_before) == 16 and files_before - files_after == {affected_file}
    assert {Path(file).parents[1] for file in files_after - files_before} == {
        Path(affected_file).parents[1]
    }
    assert dict(collect_sorted_tuples(keyed.read())) == {
        str(n): int(n == 7) for n in range(400)
    }
    assert keyed.superseded_folders() == [str(Path(affected_file).parent)]


def test_upsert_can_delete_rows_and_empty_a_bucket(keyed, of):
    keyed.replace(of(("a", 1), ("a", 2), ("b", 1), ("c", 1)))
    assert keyed.upsert(
        of(("d", 1)), instead_of=of(("a", 2), ("b", 1), ("c", 9), ("unknown", 0))
    ) == (-1, 2)
    assert collect_sorted_tuples(keyed.read()) == [("a", 1), ("c", 1), ("d", 1)]
    assert not re.search("Exchange|Join|Union", get_query_plan(keyed.read()))


def test_upserts_leave_at_most_two_files_per_bucket(spark, store_dir, of):
    table = Table(spark, store_dir, Bucketing("k", 1))
    for key in "abcd":
        table.upsert(of((key, 1)))
    assert len(get_input_files(table.read())) <= 2


def test_append_does_not_rewrite_existing_files(table, of):
    previous_files = set()
    for i in range(6):
        files = get_input_files(table.append(of(("a", i))))
        assert len(files - previous_files) == 1 and previous_files < files
        previous_files = files
    assert table.superseded_folders() == []


def test_schema_evolution_fills_missing_columns_with_null(keyed, of):
    keyed.append(of(("a", 1)))
    keyed.append(of(("b", 2)).selectExpr("true AS extra", "v", "k"))
    keyed.upsert(of(("c", 3)).selectExpr("k", "'x' AS more"))
    assert collect_sorted_tuples(keyed.read()) == [
        ("a", 1, None, None),
        ("b", 2, True, None),
        ("c", None, None, "x"),
    ]


def test_table_directory_is_self_contained(spark, tmp_path, keyed, many, of):
    keyed.replace(many)
    copied_table = Table(spark, str(shutil.copytree(keyed.path, tmp_path / "copy")))
    assert copied_table.read().count() == 400
    # Simulate another application writing to the copied table.
    keyed.upsert(of(("7", 1), ("new", 1)))
    shutil.copytree(keyed.path, copied_table.path, dirs_exist_ok=True)
    assert collect_sorted_tuples(copied_table.read()) == collect_sorted_tuples(
        keyed.read()
    )


def test_bucketed_tables_in_same_store_join_without_shuffle(
    spark, store_dir, many, as_on_a_cluster, settings, of
):
    settings({"spark.studyfacts.buckets": "5"})
    left_table = Store(spark, store_dir).keyed("core.first", "k")
    settings({"spark.studyfacts.buckets": "7"})
    right_table = Store(spark, store_dir).keyed("core.second", "k")
    for bucketed_table in (left_table, right_table):
        bucketed_table.replace(many)
        bucketed_table.append(of(("more", 1)))
        bucketed_table.upsert(of(("7", 1)))
    joined_df = left_table.read().join(
        right_table.read().withColumnRenamed("v", "w"), "k"
    )
    assert (
        "Exchange" not in get_query_plan(joined_df)
        and joined_df.filter("v = w").count() == 401
    )


@pytest.mark.parametrize(
    "most_rows, join", [(1, "ShuffledHashJoin"), (0, "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_only_when_keys_exceed_memory(
    keyed, many, of, as_on_a_cluster, monkeypatch, most_rows, join
):
    monkeypatch.setattr(sql, "BROADCAST_ROWS", most_rows)
    keyed.replace(many)
    changed_rows = [(str(i), 1) for i in range(390, 410)]
    assert keyed.upsert(of(*changed_rows)) == (10, 10)
    matched_df = keyed.lookup(of(*changed_rows, *changed_rows[:3]).select("k"))
    assert (
        join in get_query_plan(matched_df)
        and get_query_plan(matched_df).count("Exchange") == 1
    )
    assert collect_sorted_tuples(matched_df) == changed_rows


def test_bucket_count_scales_with_input_size(spark, tmp_path, settings, monkeypatch):
    monkeypatch.setattr(buckets, "BUCKET_BYTES", 100)
    (tmp_path / "studies_1.ndjson").write_bytes(bytes(2001))
    assert get_bucket_count(spark, str(tmp_path)) == int(
        spark.conf.get("spark.studyfacts.buckets")
    )

    settings({"spark.studyfacts.buckets": "", "spark.sql.shuffle.partitions": "4"})
    assert (
        get_bucket_count(spark, None)
        == get_bucket_count(spark, str(tmp_path / "absent"))
        == 4
    )
    assert get_bucket_count(spark, str(tmp_path)) == 21
    for table_name in ("studies_raw", "batch_lines", "patients"):
        (tmp_path / f"{table_name}.parquet").write_bytes(bytes(500))
    assert get_bucket_count(spark, str(tmp_path)) == 10
    settings({"spark.sql.sources.bucketing.maxBuckets": "6"})
    assert get_bucket_count(spark, str(tmp_path)) == 6


def test_initial_load_sets_bucket_count_from_input_size(
    spark, tmp_path, store_dir, settings, monkeypatch
):
    settings({"spark.studyfacts.buckets": "", "spark.sql.shuffle.partitions": "2"})
    (batch_dir := tmp_path / "delivery").mkdir()
    file_size = (batch_dir / "studies_1.ndjson").write_text(
        "".join(f"{record(f'{i:03d}')}\n" for i in range(200))
    )
    monkeypatch.setattr(buckets, "BUCKET_BYTES", file_size // 5)
    assert ingest.load_batch_folder(spark, str(batch_dir), store_dir).count() == 200
    assert (
        len(get_input_files(Store(spark, store_dir).table("raw.studies_raw").read()))
        == 5
    )


def test_table_can_be_overwritten_from_itself_with_new_schema(table, of):
    snapshot_df = table.replace(of(("a", 1)))
    table.replace(snapshot_df.selectExpr("k", "v + 1 AS v", "true AS extra"))
    assert collect_sorted_tuples(table.read()) == [("a", 2, True)]
    assert collect_sorted_tuples(snapshot_df) == [("a", 1)]


def test_failed_or_rejected_write_leaves_table_unchanged(spark, table, of):
    table.replace(of(("a", 1)))
    with pytest.raises(Exception, match="halfway"):
        table.append(
            spark.range(0, 8, 1, 8).selectExpr(
                "'b' AS k", "if(id = 7, raise_error('halfway'), 1) AS v"
            )
        )

    def reject_write(staged_df):
        raise ValueError(str(collect_sorted_tuples(staged_df)))

    with pytest.raises(ValueError, match=r"\[\('a', 2\)\]"):
        table.replace(of(("a", 2)), audit=reject_write)
    with pytest.raises(IntegrityError, match="'negative': 2"):
        table.append(
            of(("x", -1), ("y", -2), ("z", 0)), faults=["count_if(v < 0) AS negative"]
        )
    assert collect_sorted_tuples(
        table.append(of(("c", 3)), faults=["count_if(v < 0) AS negative"])
    ) == [("a", 1), ("c", 3)]


def test_crash_before_commit_marker_preserves_previous_version(keyed, of, monkeypatch):
    keyed.replace(of(("a", 1), ("b", 1)))

    def simulate_crash(spark, path):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(folders, "create_marker", simulate_crash)
        keyed.upsert(of(("a", 2), ("c", 2)))
    assert collect_sorted_tuples(keyed.read()) == [("a", 1), ("b", 1)]
    keyed.upsert(of(("b", 3)))
    assert collect_sorted_tuples(keyed.read()) == [("a", 1), ("b", 3)]


def test_tagged_writes_are_idempotent(keyed, of):
    for step in [0, 1, 1, 2, 0]:
        keyed.append(of(("a", step)), tag=f"step-{step}")
    assert keyed.upsert(of(("a", 9)), tag="step-1") == (0, 0)
    assert collect_sorted_tuples(keyed.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert keyed.tags() == ["step-0", "step-1", "step-2"]


def test_invalid_table_operations_raise(spark, store_dir, of):
    table = Table(spark, store_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError):
        table.append(of(), tag="a.b")
    with pytest.raises(ValueError):
        table.upsert(of())


def test_store_root_defaults_to_unique_scratch_directory(spark):
    first_store = Store(spark)
    second_store = Store(spark)
    assert first_store.root != second_store.root
    assert first_store.root.startswith(scratch.get_shared_scratch_root(spark))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_scratch_root(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
