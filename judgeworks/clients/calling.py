"""Model call policy, and the per-task retry and rate-limiting logic that enforces it."""

import threading
import time
from dataclasses import dataclass
from typing import NamedTuple

from judgeworks.clients.protocol import (
    ChatClient,
    ChatRequest,
    Completion,
    TransientError,
)
from judgeworks.functions.json_values import as_text
from judgeworks.vocabulary import TOKEN_LIMIT


@dataclass(frozen=True)
class CallPolicy:
    """Concurrency, rate limit, retry and checkpoint settings for model calls.

    Attributes:
        max_workers: Maximum concurrent calls across the cluster. ``None`` is one per running task.
        batch_size: Number of records a worker processes per batch.
        records_per_save: With ``max_workers``, replies are checkpointed after about this many
            records per worker, or about ``seconds_per_save`` of calls, whichever is longer. This
            bounds the work lost when an executor fails.
        requests_per_second: Maximum request rate across the cluster, including retries.
        pause_seconds: How long a worker sleeps after each record.
        max_attempts: Maximum attempts per call. Only transient failures are retried.
        retry_wait_seconds: Backoff before the first retry. Doubles with each further retry.
        timeout_seconds: Client timeout for a single request.
        max_tokens: Maximum tokens per reply.
    """

    max_workers: int | None = 4
    batch_size: int = 10
    records_per_save: int = 1000
    seconds_per_save: float = 600.0
    requests_per_second: float | None = None
    pause_seconds: float = 0.1
    max_attempts: int = 1
    retry_wait_seconds: float = 1.0
    timeout_seconds: float = 600.0
    max_tokens: int = TOKEN_LIMIT

    def __post_init__(self):
        for name, value in vars(self).items():
            allows_zero = name in (
                "seconds_per_save",
                "pause_seconds",
                "retry_wait_seconds",
            )
            if value is not None and (value < 0 or (value == 0 and not allows_zero)):
                raise ValueError(f"{name} cannot be {value}")


class CallAttempt(NamedTuple):
    """Call log entry for one request. ``started_at`` is in microseconds since the Unix epoch."""

    started_at: int
    latency_ms: int
    error: str | None
    prompt_tokens: int | None
    completion_tokens: int | None


class Reply(NamedTuple):
    """Result of a model call. Errors are recorded rather than raised, so they never fail a job."""

    success: bool
    content: str | None
    error: str | None
    attempts: int
    history: list[CallAttempt]


REPLY_TYPE = """struct<
    success: boolean, content: string, error: string, attempts: int,
    history: array<struct<
        started_at: timestamp, latency_ms: int, error: string,
        prompt_tokens: int, completion_tokens: int
    >>
>"""


class ModelCaller:
    """Makes model calls for one task. The rate limit is split evenly across ``n_tasks`` tasks."""

    def __init__(self, client: ChatClient, policy: CallPolicy, n_tasks: int = 1):
        self._client = client
        self._policy = policy
        self._interval = (
            n_tasks / policy.requests_per_second if policy.requests_per_second else 0
        )
        self._next_start = time.monotonic() + self._interval
        self._lock = threading.Lock()

    def call(self, model: str, system: str, user: str, stage: str = "") -> Reply:
        """Call a model, retrying transient failures with exponential backoff per the policy."""
        policy, history = self._policy, []
        for attempt in range(1, policy.max_attempts + 1):
            self._wait_for_turn()
            request = ChatRequest(
                model,
                system,
                user,
                policy.max_tokens,
                policy.timeout_seconds,
                attempt,
                stage,
            )
            started_at = time.time_ns() // 1000
            timer_start = time.monotonic()
            (content, *usage), exc = self._send(request)
            latency_ms = round((time.monotonic() - timer_start) * 1000)
            error = None if exc is None else as_text(str(exc))
            history.append(
                CallAttempt(
                    started_at, latency_ms, error, *map(_sanitize_token_count, usage)
                )
            )
            is_transient = isinstance(
                exc, TransientError | TimeoutError | ConnectionError
            )
            if not is_transient or attempt == policy.max_attempts:
                return Reply(exc is None, as_text(content), error, attempt, history)
            backoff = policy.retry_wait_seconds * 2 ** (attempt - 1)
            rest(max(backoff, getattr(exc, "retry_after_seconds", 0)))

    def _send(self, request: ChatRequest) -> tuple[Completion, Exception | None]:
        try:
            reply = self._client.complete(request)
        except Exception as exc:
            return Completion(None), exc
        return reply if isinstance(reply, Completion) else Completion(reply), None

    def _wait_for_turn(self) -> None:
        if self._interval:
            with self._lock:
                scheduled_start = max(self._next_start, time.monotonic())
                self._next_start = scheduled_start + self._interval
            rest(scheduled_start - time.monotonic())


def _sanitize_token_count(reported: object) -> int | None:
    """Return the token count if it is a non-negative 32-bit integer, otherwise ``None``.

    Invalid usage data from a service must not fail a task whose calls have already been billed.
    """
    return reported if type(reported) is int and 0 <= reported < 2**31 else None


def rest(seconds: float) -> None:
    """Sleep for ``seconds`` if it is positive."""
    if seconds > 0:
        time.sleep(seconds)
