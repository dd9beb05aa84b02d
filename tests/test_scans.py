"""Tests for how many times incremental jobs scan their inputs and the stored tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from studyfacts.plans import registry, stages
from studyfacts.sources.store import Store, Table
from studyfacts.streaming import feed
from studyfacts.streaming import studies as study_streams
from tests.support import (
    at,
    make_batch_lines,
    get_query_plan,
    record,
    study,
    text,
    collect_sorted_tuples,
    write_table,
    write_tables,
)


@pytest.fixture
def tally(spark):
    """Return a helper that pairs a DataFrame with an accumulator incremented each time one of its rows is computed."""

    def with_row_counter(df):
        row_counter = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(
            lambda: row_counter.add(1) or True, "boolean"
        ).asNondeterministic()
        return df.filter(counting_udf()), row_counter

    return with_row_counter


def test_tracked_load_reads_rows_once_per_table(
    spark, tmp_path, store_dir, monkeypatch, tally
):
    stored_studies = [study(key, criteria_text=text("BMI >= 25")) for key in "ABCZ"] + [
        study("D") | {"payload": None}
    ]
    updated = record("A", criteria_text=text("BMI >= 30"))
    unchanged = record("B", criteria_text=text("BMI >= 25"))
    lines = [
        updated,
        updated,
        unchanged,
        record("C"),
        record("D", criteria_text=""),
        record(None),
        None,
    ]
    data_dir = write_tables(
        tmp_path, studies_raw=stored_studies, batch_lines=make_batch_lines(lines)
    )
    original_lookup = Table.lookup
    lookup_counters = []

    def counting_lookup(table, keys):
        matched_df, row_counter = tally(original_lookup(table, keys))
        lookup_counters.append((table.path.rpartition("/")[2], row_counter))
        return matched_df

    monkeypatch.setattr(Table, "lookup", counting_lookup)
    changes_df = registry.track_matches_across_loads(spark, data_dir, store_dir)
    assert collect_sorted_tuples(
        changes_df.select("load_at", "nct_id", "change", "min_bmi")
    ) == [
        (at(1440), "A", "changed", 30.0),
        (at(1440), "C", "removed", 25.0),
    ]
    facts_df = Store(spark, store_dir).table("core.trial_facts").read()
    assert collect_sorted_tuples(facts_df.select("nct_id", "run_no")) == [
        ("A", 2),
        ("B", 1),
        ("D", 2),
        ("Z", 1),
    ]
    rows_read_by_table = sum(
        (Counter({name: row_counter.value}) for name, row_counter in lookup_counters),
        Counter(),
    )
    assert rows_read_by_table == {"trials": 4, "trial_criteria": 3, "trial_facts": 3}


def test_stream_reads_each_line_once(spark, tmp_path, store_dir, monkeypatch, tally):
    # The truncated line is synthetic.
    lines = make_batch_lines(
        [
            record("A", enrollment=1),
            record("A", enrollment=2),
            "{",
            record(None),
            record("B", ""),
            None,
        ]
    )
    data_dir = write_tables(
        tmp_path,
        studies_raw=[study("A"), study("B") | {"payload": None}],
        batch_lines=2 * lines,
    )
    batch_counters = []

    def counting_consume(store, name, folder, table, merge, replay):
        def process_batch(batch_df, tag):
            batch_df, row_counter = tally(batch_df)
            batch_counters.append(row_counter)
            merge(batch_df, tag)

        feed.consume(store, name, folder, table, process_batch, replay)

    monkeypatch.setattr(study_streams, "consume", counting_consume)
    latest_df = study_streams.stream_latest_studies(spark, data_dir, store_dir)
    assert collect_sorted_tuples(
        latest_df.select("nct_id", "source_batch", "enrollment")
    ) == [("A", "b2", 2), ("B", "b1", None)]
    assert collect_sorted_tuples(
        Store(spark, store_dir).table("quarantine.batch_lines").read()
    ) == 2 * [tuple(lines[2].values())]
    assert sum(row_counter.value for row_counter in batch_counters) == 2 * len(lines)


def test_stream_pushes_down_source_batch_filter_to_stored_rows(
    spark, tmp_path, store_dir, monkeypatch, settings
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    lines = make_batch_lines(
        [*(record(key, "b2", enrollment=1) for key in "ABCDE"), record(None, "b0")]
    )
    write_table(tmp_path / "batch_lines.parquet" / "0.parquet", "batch_lines", lines)
    data_dir = write_tables(
        tmp_path, studies_raw=list(map(study, "ABCD", ["b1", "b2", "b3", None]))
    )
    original_merge_raw = stages.merge_raw
    query_plans = []

    def capture_plan_and_merge(df, *args):
        query_plans.append(get_query_plan(df))
        return original_merge_raw(df, *args)

    monkeypatch.setattr(stages, "merge_raw", capture_plan_and_merge)
    latest_df = study_streams.stream_latest_studies(
        spark, data_dir, store_dir, replay=False
    )
    assert collect_sorted_tuples(latest_df.select("nct_id", "enrollment")) == [
        ("A", 1),
        ("B", 1),
        ("C", None),
        ("D", 1),
        ("E", 1),
    ]
    assert (
        len(query_plans) == 1
        and "GreaterThanOrEqual(source_batch,b2)" in query_plans[0]
    )
