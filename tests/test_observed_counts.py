"""Tests that metrics and audits observed during a write trigger no extra Spark jobs."""

import logging
import uuid

import pytest

from studyfacts.operators import loads, sections
from studyfacts.operators.checks import IntegrityError
from studyfacts.plans import stages
from studyfacts.plans.views import Views
from studyfacts.scratch import checkpoint
from studyfacts.sources.store import Store
from tests.support import (
    make_batch_lines,
    record,
    study,
    collect_sorted_tuples,
    write_tables,
)


def count_spark_jobs(spark, action) -> int:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


def test_criteria_split_is_validated_without_extra_jobs(
    spark, awkward_dir, monkeypatch
):
    texts_df = Views(spark, awkward_dir).texts()
    store = Store(spark)
    baseline_job_count = count_spark_jobs(
        spark,
        lambda: store.keyed("core.unverified").replace(stages.criteria_of(texts_df)),
    )
    assert (
        count_spark_jobs(spark, lambda: stages.store_criteria(texts_df, store, ""))
        == baseline_job_count
        > 0
    )

    valid_version = store.table("core.trial_criteria").version()
    split_df = stages.criteria_of(texts_df)
    assert collect_sorted_tuples(sections.count_routing_errors(split_df)) == [(0, 0)]
    monkeypatch.setattr(
        stages,
        "criteria_of",
        lambda _: split_df.withColumn("needs_llm_split", ~split_df.needs_llm_split),
    )
    with pytest.raises(
        IntegrityError, match="split_but_flagged.*unsplit_but_unflagged"
    ):
        stages.store_criteria(texts_df, store, "")
    assert store.table("core.trial_criteria").version() == valid_version


def test_load_stats_are_collected_without_extra_jobs(spark, tmp_path, caplog):
    # The truncated line is synthetic.
    lines = [
        *make_batch_lines([*map(record, "ABB"), "{}", ""], load=1),
        *make_batch_lines([record("C"), "{"], load=2),
    ]
    lines += [
        *make_batch_lines([record("D")], "notes.txt", load=3),
        *make_batch_lines([record("B"), record("E")], load=4),
    ]
    views = Views(
        spark,
        write_tables(tmp_path, studies_raw=[study("A"), study("Z")], batch_lines=lines),
    )
    observed_table, baseline_table = (
        stages.get_or_create_raw_table(Store(spark), views.input("studies_raw"))
        for _ in range(2)
    )
    pending_df = views.input("batch_lines")
    results = []

    baseline_job_count = count_spark_jobs(
        spark,
        lambda: stages.merge_raw(
            loads.get_latest_records(checkpoint(loads.stage_lines(pending_df))),
            baseline_table,
        ),
    )
    with caplog.at_level(logging.INFO, "studyfacts"):
        assert (
            count_spark_jobs(
                spark,
                lambda: results.append(stages.apply_loads(pending_df, observed_table)),
            )
            == baseline_job_count
        )
    assert results == [stages.LoadStats(applied=2, aborted=2, inserted=2, updated=1)]
    assert "landed 8 lines with 6 records" in caplog.text
