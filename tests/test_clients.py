"""Tests for the hosted client, retries and rate limiting. The API key, URL and replies are fake."""

import io
import json
import pickle
from urllib.error import HTTPError, URLError

import pytest

from judgeworks.clients import calling
from judgeworks.clients.calling import ModelCaller, CallPolicy
from judgeworks.clients.hosted import HostedChatClient

URL = "https://models.invalid/deployments/{model}/chat"


class FakeService:
    """Replay a scripted sequence of replies and exceptions, recording each request."""

    def __init__(self, *script):
        self.script, self.requests = list(script), []

    def __call__(self, request, timeout):
        self.requests.append((request, timeout))
        step = self.script.pop(0)
        if isinstance(step, Exception):
            raise step
        usage = {"prompt_tokens": 12, "completion_tokens": "many"}
        reply = {"choices": [{"message": {"content": step}}], "usage": usage}
        return io.BytesIO(json.dumps(reply).encode())


def make_http_error(code, **headers):
    return HTTPError(URL, code, "refused", headers, io.BytesIO(b"no"))


def call(service, **policy):
    return ModelCaller(HostedChatClient(URL, send=service), CallPolicy(**policy)).call(
        "m", "s", "u"
    )


@pytest.fixture
def waits(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(calling, "rest", sleep_durations.append)
    return sleep_durations


@pytest.mark.parametrize(
    ("header", "value"), [("Authorization", "Bearer k1"), ("Api-key", "k1")]
)
def test_request_format(monkeypatch, header, value):
    monkeypatch.setenv("TEST_MODEL_KEY", "k1")
    service = FakeService("hello")
    client = HostedChatClient(URL, "TEST_MODEL_KEY", header, service)
    reply = ModelCaller(client, CallPolicy(timeout_seconds=7)).call(
        "a/b", "be brief", "why?"
    )
    ((request, timeout),) = service.requests
    assert reply[:4] == (True, "hello", None, 1)
    assert [attempt[2:] for attempt in reply.history] == [(None, 12, None)]
    assert (request.full_url, timeout) == (URL.format(model="a%2Fb"), 7)
    assert request.get_header(header) == value
    assert json.loads(request.data) == {
        "model": "a/b",
        "max_completion_tokens": 32678,
        "messages": [
            {"role": "system", "content": "be brief"},
            {"role": "user", "content": "why?"},
        ],
    }
    assert b"k1" not in pickle.dumps(HostedChatClient(URL, "TEST_MODEL_KEY", header))


def test_missing_api_key_error_names_env_var():
    reply = ModelCaller(HostedChatClient(URL, "UNSET_TEST_KEY"), CallPolicy()).call(
        "m", "s", "u"
    )
    assert not reply.success and "UNSET_TEST_KEY" in reply.error


def test_transient_failures_are_retried_with_backoff(waits):
    rate_limit_error = make_http_error(429, **{"Retry-After": "30"})
    service = FakeService(
        make_http_error(503), TimeoutError(), rate_limit_error, URLError("reset"), None
    )
    assert call(service, max_attempts=9)[:4] == (True, None, None, 5)
    assert waits == [1, 2, 30, 8]


def test_retries_stop_at_max_attempts_or_non_retryable_error(waits):
    assert call(
        FakeService(make_http_error(500), make_http_error(502)), max_attempts=2
    )[2:4] == ("Error 502: no", 2)
    assert call(FakeService(make_http_error(400)), max_attempts=3)[:4] == (
        False,
        None,
        "Error 400: no",
        1,
    )


def test_rate_limit_is_split_across_tasks(waits):
    client = HostedChatClient(URL, send=FakeService("a", "b", "c"))
    caller = ModelCaller(client, CallPolicy(requests_per_second=2), n_tasks=20)
    for _ in range(3):
        caller.call("m", "s", "u")
    assert waits == pytest.approx([10, 20, 30], abs=1)


@pytest.mark.parametrize(
    "limit", [{"max_workers": 0}, {"max_attempts": 0}, {"pause_seconds": -1}]
)
def test_invalid_policy_limits_are_rejected(limit):
    with pytest.raises(ValueError):
        CallPolicy(**limit)
