"""Tests for the model clients. The endpoint, API key and responses are fake; no network requests are made."""

import io
import json
import time
import urllib.error
import urllib.request
from email.utils import formatdate

import pytest

from studyfacts.clients import ChatClient, Request, ThrottledError, RuleBasedClient
from studyfacts.preset import FACTS
from tests.support import answer, text

REQUEST = Request("Instruction. ", "Block.", FACTS.json_schema())


@pytest.fixture
def service(monkeypatch):
    """Return a factory for a client and its request log. Requests receive the given HTTP statuses in order."""
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")

    def make_client(*statuses, headers=None):
        sent_requests = []

        def urlopen(request, timeout):
            sent_requests.append(request)
            status = statuses[len(sent_requests) - 1]
            if status is None:
                raise TimeoutError
            if status != 200:
                raise urllib.error.HTTPError(
                    request.full_url, status, "", headers or {}, None
                )
            return io.StringIO(
                json.dumps({"choices": [{"message": {"content": "{}"}}]})
            )

        monkeypatch.setattr(urllib.request, "urlopen", urlopen)
        return (
            ChatClient(
                "https://models.invalid/chat", "reader", "MADE_UP_KEY", first_pause=0
            ),
            sent_requests,
        )

    return make_client


def test_request_includes_prompt_schema_and_limits(service):
    client, sent_requests = service(200)
    assert client.complete(REQUEST) == "{}"
    body = json.loads(sent_requests[0].data)
    assert body["messages"] == [{"role": "user", "content": "Instruction. Block."}]
    assert (body["model"], body["temperature"], body["max_tokens"]) == (
        "reader",
        0,
        500,
    )
    assert body["response_format"]["json_schema"]["schema"] == FACTS.json_schema()
    assert sent_requests[0].get_header("Authorization") == "Bearer not-a-real-key"


def test_retries_transient_errors(service):
    client, sent_requests = service(429, None, 503, 200)
    assert client.complete(REQUEST) == "{}"
    assert len(sent_requests) == 4


def test_propagates_retry_after_delay(service):
    for retry_after, seconds in {
        "90": 90,
        "0": 0,
        formatdate(time.time() + 60, usegmt=True): 60,
    }.items():
        client, sent_requests = service(429, headers={"Retry-After": retry_after})
        with pytest.raises(ThrottledError) as exc_info:
            client.complete(REQUEST)
        assert (
            exc_info.value.seconds == pytest.approx(seconds, abs=5)
            and len(sent_requests) == 1
        )
    assert (
        service(503, 200, headers={"Retry-After": "soon"})[0].complete(REQUEST) == "{}"
    )


@pytest.mark.parametrize(
    "statuses, error",
    [
        ([500] * 4, ConnectionError),
        ([400], urllib.error.HTTPError),
        ([401], PermissionError),
    ],
)
def test_raises_on_persistent_or_non_retryable_errors(service, statuses, error):
    client, sent_requests = service(*statuses)
    with pytest.raises(error):
        client.complete(REQUEST)
    assert len(sent_requests) == len(statuses)


@pytest.mark.parametrize(
    "criteria, facts",
    [
        (text("Body mass index of at least 30 kg/m2"), {"min_bmi": 30}),
        (text("BMI 27–39.9 kg/m²"), {"min_bmi": 27, "max_bmi": 39.9}),
        (text("BMI no higher than 45"), {"max_bmi": 45}),
        (text("BMI >= 95th percentile"), {}),
        (text("HbA1c of 48 mmol/mol or more"), {"hba1c_threshold": 6.5}),
        (text("Type 2 diabetes", "Diabetes insipidus"), {"requires_diabetes": True}),
        (
            text("A parent with diabetes", "Insulin-dependent diabetes"),
            {"excludes_diabetes": True},
        ),
        (
            text("A year since the last pregnancy", "Gastric bypass"),
            {"excludes_prior_bariatric_surgery": True},
        ),
    ],
)
def test_rule_based_client_extracts_facts(criteria, facts):
    assert json.loads(
        RuleBasedClient().complete(REQUEST._replace(criteria_block=criteria))
    ) == answer(**facts)
