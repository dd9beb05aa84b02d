"""Check that a task's Python memory usage does not grow with its input size. All texts are synthetic."""

import tracemalloc
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from studyfacts import calling, kernels
from studyfacts.plans import evaluation, extraction
from tests.support import make_label, study, write_tables

FEATURES = np.arange(kernels.NUM_FEATURES)
TEXT_KERNELS = {
    "features": kernels.with_features,
    "scores": partial(
        kernels.linear_scores, features=FEATURES, weights={"score": np.sin(FEATURES)}
    ),
    "sketches": partial(kernels.word_sketches, orderings=2),
}
FEATURE_KERNELS = {
    "counts": partial(kernels.feature_counts, targets=["y"]),
    "products": partial(
        kernels.gram_products,
        targets=["y"],
        features=FEATURES,
        vectors=FEATURES[:, None] % 7.0,
    ),
}
KERNELS = TEXT_KERNELS | FEATURE_KERNELS


def make_kernel_batch(kernel_name: str, texts: list[str | None]) -> pa.RecordBatch:
    labels = [(True, False, None)[n % 3] for n in range(len(texts))]
    batch = pa.record_batch({"text": texts, "weight": [2] * len(texts), "y": labels})
    if kernel_name in TEXT_KERNELS:
        return batch
    return (
        pa.Table.from_batches(kernels.with_features([batch]))
        .combine_chunks()
        .to_batches()[0]
    )


@pytest.mark.parametrize("name", KERNELS)
def test_peak_memory_does_not_grow_with_batch_size(name):
    def measure_peak_memory(num_rows):
        batch = make_kernel_batch(
            name, [" ".join(f"w{n}" for n in range(500))] * num_rows
        )
        tracemalloc.start()
        try:
            assert sum(map(len, KERNELS[name]([batch]))) > 0
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6000) < 1.2 * measure_peak_memory(1500)


@pytest.mark.parametrize("name", KERNELS)
def test_results_are_independent_of_batch_boundaries(monkeypatch, name):
    batch = make_kernel_batch(
        name, [None, "", "BMI ≥ 30", "…", "a b c " * 40, "b", None, "c a", "é 7.5"]
    )

    def run_kernel(*batches):
        # A sketch's words are an unordered set, so sort them before comparing.
        output_rows = pa.Table.from_batches(KERNELS[name](batches)).to_pylist()
        return [row | {"words": sorted(row.get("words", []))} for row in output_rows]

    expected = run_kernel(batch)
    monkeypatch.setattr(kernels, "_SLICE_SIZE", 4)
    monkeypatch.setattr(kernels, "_SUMS_PER_BATCH", 3)
    assert run_kernel(batch.slice(0, 0), batch) == expected


@pytest.mark.parametrize(
    "job", [extraction.extract_with_examples, evaluation.compare_example_prompts]
)
def test_arrow_batch_size_is_bounded_for_long_prompts(
    spark, tmp_path, settings, monkeypatch, job
):
    keys = [f"K{n}" for n in range(24)]
    studies = [study(key, criteria_text="adults " + "-" * 100_000) for key in keys]
    data_dir = write_tables(
        tmp_path,
        studies_raw=studies,
        hand_labels=[make_label(n, key) for n, key in enumerate(keys)],
    )

    def record_batch_sizes(batches, **options):
        for batch in batches:
            (tmp_path / f"{uuid.uuid4().hex}.size").write_text(str(batch.nbytes))
            yield batch.drop_columns("criteria_block").append_column(
                "answer", pa.nulls(len(batch), pa.string())
            )

    monkeypatch.setattr(calling, "answer_batches", record_batch_sizes)
    max_bytes_conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    settings({"spark.sql.shuffle.partitions": "1", max_bytes_conf_key: "50m"})
    job(spark, data_dir)
    batch_sizes = [int(path.read_text()) for path in tmp_path.glob("*.size")]
    assert sum(batch_sizes) > 24 * 400_000 and max(batch_sizes) < 6_000_000
    assert spark.conf.get(max_bytes_conf_key) == "50m"
