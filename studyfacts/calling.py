"""Model calls from Spark tasks, with rate limiting and a circuit breaker.

A failed call is stored as a row of nulls and is not retried by later runs. That is correct for a study the model
can't handle, but an outage would fill the table with nulls. After consecutive failures, a probe request therefore
checks whether the service itself is down.

This module is shipped to the executors with each task, so its only import from the package is ``clients``.
"""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from studyfacts.clients import ModelConfig, Request, ThrottledError

# Maximum consecutive retries of a throttled call before it counts as failed.
_MAX_THROTTLE_RETRIES = 5


class OutageError(RuntimeError):
    """Raised when the model service is unavailable."""


class RateLimiter:
    """Spaces calls evenly across a task's threads and pauses all of them when the service requests a backoff."""

    def __init__(self, calls_per_second: float | None):
        self._interval = 1 / calls_per_second if calls_per_second else 0.0
        self._free_at = time.monotonic()
        self._lock = threading.Lock()

    def wait_for_turn(self) -> None:
        while True:
            with self._lock:
                now = time.monotonic()
                wait_seconds = self._free_at - now
                if wait_seconds <= 0:
                    self._free_at = now + self._interval
                    return
            time.sleep(wait_seconds)

    def hold(self, seconds: float) -> None:
        with self._lock:
            self._free_at = max(self._free_at, time.monotonic() + seconds)


class GuardedClient:
    """Wraps a task's model client with a rate limiter and a circuit breaker.

    The breaker opens after ``model.trips_after`` consecutive errors, and no more studies are sent until a probe
    succeeds. The probe replays a previously successful request, falling back to ``default_probe``. If it succeeds
    immediately, the errors are attributed to the studies. If it succeeds only after a backoff from ``model.pauses``,
    the failed studies are retried. If it never succeeds, the task fails with ``OutageError``.
    """

    def __init__(
        self, model: ModelConfig, default_probe: Request, map_fn: Callable = map
    ):
        self._model = model
        self._client = model.connect()
        self._each = map_fn
        self._limiter = RateLimiter(
            model.calls_per_second and model.calls_per_second / (model.tasks or 1)
        )
        self._probe = default_probe
        self._has_answered = False
        self._errors_in_a_row: dict[int, Exception] = {}
        self._is_open = False
        self._kinds_logged: set[type] = set()
        self._lock = threading.Lock()

    def answers(self, requests: Sequence[Request]) -> list[str | None]:
        """Return the answer to each request, or None for calls that failed while the service was up."""
        answers, retried = {}, set()

        def process_request(place: int) -> None:
            if not self._is_open:
                answers[place] = self._ask(place, requests[place])

        while pending := [
            index for index in range(len(requests)) if index not in answers
        ]:
            list(self._each(process_request, pending))
            if self._suspects_outage() and self._waited_for_recovery():
                for index in self._errors_in_a_row.keys() - retried:
                    retried.add(index)
                    del answers[index]
            self._errors_in_a_row, self._is_open = {}, False
        return [answers[index] for index in range(len(requests))]

    def _ask(self, place: int, request: Request) -> str | None:
        result = self._call(request)
        with self._lock:
            if isinstance(result, Exception):
                self._errors_in_a_row[place] = result
                self._is_open |= len(self._errors_in_a_row) >= self._model.trips_after
            elif not self._is_open:
                self._errors_in_a_row, self._probe, self._has_answered = (
                    {},
                    request,
                    True,
                )
        return (
            result.encode(errors="replace").decode()
            if isinstance(result, str)
            else None
        )

    def _suspects_outage(self) -> bool:
        """Return whether the latest errors suggest an outage.

        The last few calls of a batch can't trip the breaker, so their errors are classified by exception type.
        """
        errors = self._errors_in_a_row.values()
        return self._is_open or any(
            isinstance(error, OSError) or not self._has_answered for error in errors
        )

    def _waited_for_recovery(self) -> bool:
        """Probe with backoff until the service responds, and return whether it was down."""
        for attempt, delay in enumerate([0.0, *self._model.pauses]):
            self._limiter.hold(delay)
            result = self._call(self._probe)
            if not isinstance(result, Exception):
                return attempt > 0
        raise OutageError(
            f"{self._model.name} is down, and still after {sum(self._model.pauses):g} s"
        ) from result

    def _call(self, request: Request) -> str | Exception | None:
        for _ in range(1 + _MAX_THROTTLE_RETRIES):
            self._limiter.wait_for_turn()
            try:
                return self._client.complete(request)
            except PermissionError:
                raise
            except ThrottledError as error:
                self._limiter.hold(error.seconds)
                last_error = error
            except Exception as error:
                last_error = error
                break
        if type(last_error) not in self._kinds_logged:
            self._kinds_logged.add(type(last_error))
            logging.getLogger(__name__).warning(
                "a call to %s failed: %r", self._model.name, last_error
            )
        return last_error


def answer_batches(
    batches: Iterator[pa.RecordBatch],
    model: ModelConfig,
    instruction: str,
    schema: dict,
) -> Iterator[pa.RecordBatch]:
    """Replace each row's ``criteria_block`` with the model's ``answer``, which is null if the call fails."""
    client = None
    with ThreadPoolExecutor(model.threads) as pool:
        for batch in batches:
            client = client or GuardedClient(
                model,
                Request(instruction, "", schema),
                pool.map if model.threads > 1 else map,
            )
            requests = [
                Request(instruction, block, schema)
                for block in batch["criteria_block"].to_pylist()
            ]
            answers = pa.array(client.answers(requests), pa.string())
            yield batch.drop_columns("criteria_block").append_column("answer", answers)
