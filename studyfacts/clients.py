"""Model clients.

A client has one method, ``complete(request)``, which returns the answer as JSON text. If it raises or returns None,
the call fails for that study and the job continues, unless ``calling`` detects a service outage. Two exceptions are
special: ``ThrottledError`` triggers a delayed retry, and ``PermissionError`` fails the job, since no later call can
succeed.

This module is shipped to the executors with each task, so it imports nothing else from the package.
"""

from __future__ import annotations

import json
import os
import re
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from typing import NamedTuple, Protocol

# Few-shot prompt labels that precede an example's text, its answer, and the target study's text.
EXAMPLE_LABEL = "WORKED EXAMPLE (%d characters):\n"
ANSWER_LABEL = "\n\nANSWER:\n"
QUESTION_LABEL = "THE STUDY TO ANSWER FOR:\n"


class Request(NamedTuple):
    """A single completion request."""

    instruction: str
    criteria_block: str
    schema: dict
    temperature: float = 0.0
    max_tokens: int = 500

    @property
    def prompt(self) -> str:
        return self.instruction + self.criteria_block


class Client(Protocol):
    def complete(self, request: Request) -> str | None: ...


class ThrottledError(ConnectionError):
    """Raised when the service asks the client to back off for ``seconds``."""

    def __init__(self, seconds: float):
        super().__init__(seconds)
        self.seconds = seconds


class ModelConfig(NamedTuple):
    """Connection, concurrency and rate limit settings for a model.

    connect            Client factory, called once per task.
    threads            Number of concurrent calls per task.
    tasks              If set, the number of tasks that call the model.
    calls_per_second   If set, the overall rate limit, split evenly across tasks.
    trips_after        Consecutive errors after which a task opens its circuit breaker and probes the service.
    pauses             Backoff in seconds before each probe retry. The job fails if the last retry fails.
    """

    name: str
    connect: Callable[[], Client]
    threads: int = 1
    tasks: int | None = None
    calls_per_second: float | None = None
    trips_after: int = 10
    pauses: Sequence[float] = (1.0, 4.0)


class KeywordClient:
    """A free, deterministic stub that matches a few fixed phrases. Intended for trying out the jobs."""

    NUMBER_AFTER = {
        "min_bmi": re.compile(rb"bmi >= ([0-9]+(?:\.[0-9]+)?)"),
        "max_bmi": re.compile(rb"bmi <= ([0-9]+(?:\.[0-9]+)?)"),
        "hba1c_threshold": re.compile(rb"hba1c >= ([0-9]+(?:\.[0-9]+)?)"),
    }
    FLAG_PHRASES = {
        "requires_diabetes": b"diagnosed type 2 diabetes",
        "excludes_diabetes": b"insulin-dependent diabetes",
        "excludes_prior_bariatric_surgery": b"bariatric",
        "excludes_pregnancy": b"pregnan",
    }
    FAILS_ON = b"see protocol appendix"
    HBA1C_MENTION = re.compile(rb"(?:hba1c|glycated haemoglobin) (<|under|up to)?")
    EXAMPLE = re.compile(re.escape(EXAMPLE_LABEL).replace("%d", "([0-9]+)"))

    def complete(self, request: Request) -> str | None:
        example_answers, block = self._split_examples(request.criteria_block)
        # Lowercasing bytes affects ASCII letters only.
        text = block.encode().lower()
        if self.FAILS_ON in text:
            return None
        if "hba1c_direction" in request.schema["properties"]:
            return json.dumps({"hba1c_direction": self._hba1c_direction(text)})
        matches = {
            name: pattern.search(text) for name, pattern in self.NUMBER_AFTER.items()
        }
        numbers = {
            name: float(match[1]) if match else None for name, match in matches.items()
        }
        flags = {name: phrase in text for name, phrase in self.FLAG_PHRASES.items()}
        # Few-shot examples have only one effect: excludes_diabetes is set if a majority of them set it.
        flags["excludes_diabetes"] |= 2 * sum(
            answer["excludes_diabetes"] for answer in example_answers
        ) > len(example_answers)
        return json.dumps(numbers | flags)

    def _split_examples(self, block: str) -> tuple[list[dict], str]:
        """Return the answers of the block's leading few-shot examples, and the remaining text."""
        example_answers = []
        while label := self.EXAMPLE.match(block):
            answer, _, block = block[
                label.end() + int(label[1]) + len(ANSWER_LABEL) :
            ].partition("\n\n")
            example_answers.append(json.loads(answer))
        return example_answers, block

    def _hba1c_direction(self, text: bytes) -> str | None:
        if not (mention := self.HBA1C_MENTION.search(text)):
            return None
        is_exclusion = b"exclusion section:" in text[: mention.start()]
        return "ceiling" if bool(mention[1]) != is_exclusion else "floor"


KEYWORD_STUB_MODEL = ModelConfig("keyword stand-in", KeywordClient)


class RuleBasedClient:
    """A free regex baseline that matches common phrasings line by line. Not a substitute for a model."""

    HEADER = re.compile(
        r"\W*(?:key )?(?:(exclusion|not eligible|who cannot)|inclusion|eligible|who can)"
    )
    NOT_A_RULE = re.compile(
        r"percentile|bmi band|insipidus|relative|parent|sibling|household|family"
    )
    NUMBER = re.compile(r"(?<![a-z^0-9.])[0-9]+(?:\.[0-9]+)?")
    CEILING = re.compile(
        r"<|≤|under|below|at most|up to|no (?:higher|more) than|or less"
    )
    RANGE = re.compile(r"[0-9] ?(?:-|–|to) ?[0-9]|between")
    # Each flag's pattern, and whether it applies to the exclusion section (True) or the inclusion section (False).
    FLAGS = {
        "requires_diabetes": (re.compile(r"\bdiabetes|\bt[12]dm\b"), False),
        "excludes_diabetes": (re.compile(r"\bdiabetes|\bt[12]dm\b"), True),
        "excludes_prior_bariatric_surgery": (
            re.compile(r"bariatric|gastric (?:band|bypass|sleeve)"),
            True,
        ),
        "excludes_pregnancy": (
            re.compile(r"pregnan|breastfeed|lactating|nursing a"),
            True,
        ),
    }

    def complete(self, request: Request) -> str:
        facts = dict.fromkeys(KeywordClient.NUMBER_AFTER) | dict.fromkeys(
            self.FLAGS, False
        )
        in_exclusion_section = False
        for line in request.criteria_block.lower().splitlines():
            if header := self.HEADER.match(line):
                in_exclusion_section = bool(header[1])
            if self.NOT_A_RULE.search(line):
                continue
            for name, (pattern, is_exclusion_flag) in self.FLAGS.items():
                if is_exclusion_flag == in_exclusion_section and pattern.search(line):
                    facts[name] = True
            for name, value in self._thresholds(line, in_exclusion_section).items():
                if facts[name] is None:
                    facts[name] = value
        return json.dumps(facts)

    def _thresholds(self, line: str, in_exclusion_section: bool) -> dict[str, float]:
        is_hba1c_rule = "hba1c" in line or "glycated h" in line
        is_bmi_rule = not in_exclusion_section and (
            "bmi" in line or "body mass index" in line
        )
        if not (is_hba1c_rule or is_bmi_rule) or not (
            numbers := self.NUMBER.findall(line)
        ):
            return {}
        first = float(numbers[0])
        last = float(numbers[-1])
        if is_hba1c_rule:
            # The published conversion from IFCC units (mmol/mol) to NGSP percent.
            return {
                "hba1c_threshold": (
                    round(0.09148 * first + 2.152, 1) if first > 20 else first
                )
            }
        if last > first and (self.CEILING.search(line) or self.RANGE.search(line)):
            return {"min_bmi": first, "max_bmi": last}
        return (
            {"max_bmi": first}
            if self.CEILING.search(line)
            else {"min_bmi": min(first, last)}
        )


RULE_BASED_MODEL = ModelConfig("wording rules", RuleBasedClient)


class ChatClient:
    """Client for a hosted model behind a chat-completions endpoint that supports JSON Schema output.

    The API key is read on the executor, from the environment variable ``key_variable``, so that it
    never appears in a query plan or log. Throttled and failed requests are retried with exponential
    backoff, unless the response specifies a delay in ``Retry-After``, which raises ``ThrottledError``.
    """

    def __init__(
        self,
        url: str,
        model: str,
        key_variable: str | None = None,
        attempts: int = 4,
        first_pause: float = 1.0,
        timeout: float = 60.0,
    ):
        self.url, self.model = url, model
        self.attempts = attempts
        self.first_pause = first_pause
        self.timeout = timeout
        self.headers = {"Content-Type": "application/json"}
        if key_variable:
            self.headers["Authorization"] = f"Bearer {os.environ[key_variable]}"

    def complete(self, request: Request) -> str | None:
        body = {
            "model": self.model,
            "messages": [{"role": "user", "content": request.prompt}],
            "temperature": request.temperature,
            "max_tokens": request.max_tokens,
            "response_format": {
                "type": "json_schema",
                "json_schema": {
                    "name": "facts",
                    "strict": True,
                    "schema": request.schema,
                },
            },
        }
        return self._post(json.dumps(body).encode())["choices"][0]["message"]["content"]

    def _post(self, body: bytes) -> dict:
        http_request = urllib.request.Request(self.url, body, self.headers)
        last_error = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause * 2 ** (attempt - 1))
            try:
                with urllib.request.urlopen(
                    http_request, timeout=self.timeout
                ) as response:
                    return json.load(response)
            except urllib.error.HTTPError as error:
                if error.code in (401, 403, 404):
                    raise PermissionError(
                        f"{self.url} answered {error.code}"
                    ) from error
                if error.code < 500 and error.code not in (408, 429):
                    raise
                if (
                    seconds := _parse_retry_after(error.headers.get("Retry-After", ""))
                ) is not None:
                    raise ThrottledError(seconds) from error
                last_error = error
            except OSError as error:
                last_error = error
        raise ConnectionError(f"no answer in {self.attempts} attempts") from last_error


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a ``Retry-After`` header (seconds or an HTTP date) into a delay in seconds, or None if invalid."""
    if re.fullmatch(r"[0-9]+(\.[0-9]+)?", retry_after.strip()):
        return float(retry_after)
    date = parsedate_tz(retry_after)
    return date and max(0.0, mktime_tz(date) - time.time())


def create_hosted_model(
    url: str, name: str, key_variable: str | None = None, **overrides
) -> ModelConfig:
    """Configure model ``name`` at the chat-completions endpoint ``url``. ``overrides`` are ``ModelConfig`` fields."""
    defaults = {"threads": 8, "pauses": (5.0, 30.0, 120.0)}
    return ModelConfig(
        name, partial(ChatClient, url, name, key_variable), **defaults | overrides
    )
