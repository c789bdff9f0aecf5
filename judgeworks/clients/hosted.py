"""HTTP client for services that implement the common chat-completions API."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError, URLError
from urllib.parse import quote
from urllib.request import Request, urlopen

from judgeworks.clients.protocol import ChatRequest, Completion, TransientError

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)


class RequestRejectedError(Exception):
    """Raised when a request fails with a non-retryable error."""


@dataclass(frozen=True)
class HostedChatClient:
    """Posts each request to a chat-completions endpoint and returns the first choice.

    Attributes:
        url: Endpoint URL. May contain a ``{model}`` placeholder for per-deployment URLs.
        key_variable: Environment variable that holds the API key *on the executors*, so the key
            itself never appears in a query plan, a log or a pickled task.
        key_header: Header that carries the API key; ``Authorization`` sends it as a bearer token.
        send: A ``urlopen``-compatible callable. Override it to add a proxy or custom authentication.
    """

    url: str
    key_variable: str | None = None
    key_header: str = "Authorization"
    send: Callable = urlopen

    def complete(self, request: ChatRequest) -> Completion:
        """Return the completion. Rate limits and server errors raise ``TransientError``."""
        try:
            with self.send(
                self._post(request), timeout=request.timeout_seconds
            ) as response:
                body = json.load(response)
        except HTTPError as exc:
            with exc:
                message = f"Error {exc.code}: {exc.read().decode(errors='replace')}"
            if exc.code in _RETRYABLE_STATUSES or exc.code >= 500:
                retry_after = exc.headers.get("Retry-After", "")
                raise TransientError(
                    message, float(retry_after) if retry_after.isdecimal() else 0
                ) from exc
            raise RequestRejectedError(message) from exc
        except URLError as exc:
            raise TransientError(str(exc.reason)) from exc
        content = body["choices"][0]["message"].get("content")
        usage = body.get("usage") or {}
        return Completion(
            content, usage.get("prompt_tokens"), usage.get("completion_tokens")
        )

    def _post(self, request: ChatRequest) -> Request:
        body = {
            "model": request.model,
            "max_completion_tokens": request.max_tokens,
            "messages": [
                {"role": "system", "content": request.system},
                {"role": "user", "content": request.user},
            ],
        }
        url = self.url.replace("{model}", quote(request.model, safe=""))
        http_request = Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.key_variable:
            api_key = os.environ.get(self.key_variable)
            if not api_key:
                raise RequestRejectedError(
                    f"{self.key_variable} is not set on this executor"
                )
            use_bearer = self.key_header.lower() == "authorization"
            http_request.add_unredirected_header(
                self.key_header, f"Bearer {api_key}" if use_bearer else api_key
            )
        return http_request
