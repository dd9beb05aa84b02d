"""Test helpers for building small input tables and comparing results. All data is synthetic."""

from __future__ import annotations

import io
import json
import math
import os
import uuid
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from studyfacts import restated
from studyfacts.clients import KeywordClient, ModelConfig
from studyfacts.preset import FACTS, KEY_PATH, STUDY_FIELDS
from studyfacts.sources.inputs import SCHEMAS

START_TIME = datetime(2025, 3, 8, 22)

# Disable partition coalescing and automatic broadcast joins so small data is shuffled like large data.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(minutes: float) -> datetime:
    return START_TIME + timedelta(minutes=minutes)


def text(inclusion: str = "adults", exclusion: str = "smokers") -> str:
    return f"Inclusion Criteria:\n* {inclusion}\n\nExclusion Criteria:\n* {exclusion}"


def document(key, **fields) -> dict:
    root: dict = {}
    for path, value in [
        (KEY_PATH, key),
        *((STUDY_FIELDS[n].path, v) for n, v in fields.items()),
    ]:
        *parents, leaf = path.split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return root


def study(key: str, batch: str = "b1", **fields) -> dict:
    payload = json.dumps(document(key, **fields), ensure_ascii=False)
    return {
        "nct_id": key,
        "payload": payload,
        "ingested_at": START_TIME,
        "source_batch": batch,
    }


def record(key, batch="b2", **fields) -> str:
    return json.dumps(
        {"nct_id": key, "payload": document(key, **fields), "source_batch": batch}
    )


def make_batch_lines(
    lines, file_name: str = "studies_x.ndjson", load: int = 1
) -> list[dict]:
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
            "load_at": at(load * 1440),
        }
        for line_no, line in enumerate(lines, 1)
    ]


def page(
    batch: str, number: int, studies: list, last: bool = False, **extra_fields
) -> dict:
    body = {
        "studies": studies,
        **({} if last else {"nextPageToken": f"t{number + 1}"}),
        **extra_fields,
    }
    return {
        "source_batch": batch,
        "page_no": number,
        "page_token": f"t{number}" if number > 1 else None,
        "http_status": 200,
        "fetched_at": at(number),
        "body": json.dumps(body),
    }


def answer(**facts) -> dict:
    return dict.fromkeys(FACTS.numbers) | dict.fromkeys(FACTS.flags, False) | facts


def reply(raw_message, **extra_fields) -> str:
    return json.dumps(
        {"structured_output": [{"raw_message": raw_message}], **extra_fields}
    )


def make_call(
    call_id: int,
    key: str,
    minute: float,
    reply_text: str | None,
    run_name: str = "production",
) -> dict:
    timestamp = at(minute)
    return {
        "call_id": call_id,
        "nct_id": key,
        "run_name": run_name,
        "called_at": timestamp,
        "logged_at": timestamp,
        "reply": reply_text,
    }


def extracted(**facts_by_key) -> list[dict]:
    return [
        make_call(n, key, 0, reply(answer(**facts)))
        for n, (key, facts) in enumerate(facts_by_key.items())
    ]


def make_label(row_no: int, key: str, **cells) -> dict:
    return {
        "sheet_name": "s",
        "row_no": row_no,
        "nct_id": key,
        **dict.fromkeys(FACTS.flags, "FALSE"),
        **cells,
    }


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given input tables, create any missing ones as empty, and return the directory path."""
    for name in SCHEMAS:
        path = data_dir / f"{name}.parquet"
        if name in tables or not path.exists():
            write_table(path, name, tables.get(name, []))
    return str(data_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def query_reference_table(name: str, data_dir: str) -> pa.Table:
    return connect(data_dir).sql(restated.build_statement(name)).to_arrow_table()


def query_reference_rows(name: str, data_dir: str) -> list[dict]:
    return query_reference_table(name, data_dir).to_pylist()


def rows(df) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted((tuple(row.values()) for row in rows(df)), key=repr)


def evaluate_expression(spark, expression: str, **columns) -> list:
    return (
        spark.createDataFrame(pa.table(columns))
        .selectExpr(expression)
        .toArrow()[0]
        .to_pylist()
    )


def get_query_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows are equal, ignoring row order and small floating-point differences."""

    def sort_key(row):
        return repr(
            [
                round(value, 5) + 0 if isinstance(value, float) else value
                for value in row.values()
            ]
        )

    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_reference(actual: pa.Table, name: str, data_dir: str) -> None:
    expected = query_reference_table(name, data_dir)
    connection = duckdb.connect()
    assert (
        connection.from_arrow(actual).description
        == connection.from_arrow(expected).description
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def make_fake_model(respond, **limits) -> ModelConfig:
    """Return a model config whose fake client replies with ``respond(request)``."""

    class FakeClient:
        def complete(self, request):
            return respond(request)

    return ModelConfig("made up", FakeClient, **limits)


class CallRecordingModel:
    """Fake model that writes each request to its own file so calls can be counted across Spark tasks."""

    def __init__(self, log_dir: Path):
        log_dir.mkdir(parents=True, exist_ok=True)
        self._folder, self._seen = log_dir, set()

        class RecordingClient(KeywordClient):
            def complete(self, request):
                with open(os.path.join(log_dir, uuid.uuid4().hex), "w") as file:
                    json.dump(request._asdict(), file)
                return super().complete(request)

        self.model = ModelConfig("recording", RecordingClient)

    def new_requests(self) -> list[dict]:
        """Return the requests recorded since the previous call to this method."""
        new_paths = set(self._folder.iterdir()) - self._seen
        self._seen |= new_paths
        return [json.loads(path.read_text()) for path in new_paths]
