"""The interface between the library and a chat model."""

from typing import NamedTuple, Protocol


class ChatRequest(NamedTuple):
    """A single completion attempt. ``stage`` is the evaluation stage, such as ``ft`` or ``judge``."""

    model: str
    system: str
    user: str
    max_tokens: int
    timeout_seconds: float
    attempt: int
    stage: str = ""


class Completion(NamedTuple):
    """Reply text and the token usage reported by the service."""

    content: str | None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


class ChatClient(Protocol):
    """Protocol for chat completion clients.

    Each task gets a pickled copy, which its worker threads share, so open connections lazily.
    """

    def complete(self, request: ChatRequest) -> Completion | str | None:
        """Return a ``Completion`` or just its text. Raise on failure."""


class TransientError(Exception):
    """A retryable failure, such as a rate limit. Timeouts and connection errors are also retried."""

    def __init__(self, message: str, retry_after_seconds: float = 0.0):
        super().__init__(message)
        self.retry_after_seconds = retry_after_seconds
