"""Offline mock chat clients for dry-running a job on real data without API costs.

Replies are derived from a hash of the user message, so dry runs are deterministic. A fixed
fraction of calls simulates each failure mode of a real service.
"""

import json
from hashlib import md5

from judgeworks.clients.protocol import ChatRequest, Completion, TransientError
from judgeworks.vocabulary import (
    ANSWER_STAGES,
    CANDIDATES,
    CRITERIA,
    DEFECTS,
    PAIRWISE_SIDES,
    REASONING_COLUMNS,
    SCORE_COLUMNS,
)

_MALFORMED_REPLIES = {1: None, 2: "not json", 3: "{} x", 4: "[]"}
_TRANSIENT_FAULTS = {0: "rate_limit", 1: "rate_limit", 2: "timeout"}
_MOCK_REASON = "Scored by the stand-in judge."
_MOCK_REASONING_FIELDS = dict.fromkeys(REASONING_COLUMNS.values(), _MOCK_REASON)


def _hash_to_int(message_hash, salt: str) -> int:
    """Return the first 32 bits of the MD5 of ``<user message>:<salt>`` as an integer."""
    salted_hash = message_hash.copy()
    salted_hash.update(f":{salt}".encode())
    return int.from_bytes(salted_hash.digest()[:4], "big")


def _mock_score(message_hash, salt: str) -> float:
    return _hash_to_int(message_hash, salt) % 101 / 100


def _mock_verdict(message_hash) -> dict:
    scores = {name: _mock_score(message_hash, name) for name in CANDIDATES}
    fields = {SCORE_COLUMNS[name]: value for name, value in scores.items()}
    return {
        "best_answer": max(scores, key=scores.get),
        **fields,
        **_MOCK_REASONING_FIELDS,
    }


def _mock_pairwise_verdict(message_hash) -> dict:
    """Simulate a judge that ignores the prompt's weights and averages its two scores equally."""
    fields, combined_scores = {}, {}
    for side in PAIRWISE_SIDES:
        scores = [
            _mock_score(message_hash, f"{side}_{name}")
            for name in ("coverage", "readability")
        ]
        combined_scores[side] = (scores[0] + scores[1]) / 2
        fields[f"{side}_scores"] = [*scores, combined_scores[side]]
        fields[f"{side}_scoring_reasoning"] = _MOCK_REASON
    return {"best_answer": max(combined_scores, key=combined_scores.get), **fields}


def _mock_rubric_scores(message_hash) -> dict:
    def mock_field(candidate: str, name: str) -> float | bool:
        hash_value = _hash_to_int(message_hash, f"{candidate}.{name}")
        return hash_value % 26 / 100 if name in CRITERIA else hash_value % 10 == 0

    return {
        c: {name: mock_field(c, name) for name in (*CRITERIA, *DEFECTS)}
        for c in CANDIDATES
    }


_MOCK_JUDGES = {
    "judge": _mock_verdict,
    "pairwise_judge": _mock_pairwise_verdict,
    "rubric": _mock_rubric_scores,
}


class MockChatClient:
    """Returns verdicts for models ``judge``, ``pairwise_judge`` and ``rubric``, else answers."""

    def complete(self, request: ChatRequest) -> str | None:
        message_hash = md5(request.user.encode(), usedforsecurity=False)
        fault_bucket = _hash_to_int(message_hash, request.model) % 40
        if fault_bucket == 0:
            raise RuntimeError("model unavailable")
        if fault_bucket in _MALFORMED_REPLIES:
            return _MALFORMED_REPLIES[fault_bucket]
        if request.model in _MOCK_JUDGES and request.stage not in ANSWER_STAGES:
            return json.dumps(_MOCK_JUDGES[request.model](message_hash))
        answer = json.dumps(f"{request.model}:{message_hash.hexdigest()}")
        return f'{{"answer":{answer}}}'


class StageMockClient(MockChatClient):
    """Mocks any deployment by choosing the reply from the request's stage instead of its model."""

    def complete(self, request: ChatRequest) -> str | None:
        return super().complete(request._replace(model=request.stage))


class MeteredMockClient(MockChatClient):
    """Mocks deployments that answer and judge, report token usage and throttle 10% of attempts."""

    def complete(self, request: ChatRequest) -> Completion:
        message_hash = md5(request.user.encode(), usedforsecurity=False)
        if _hash_to_int(message_hash, f"{request.stage}{request.attempt}") % 10 == 0:
            raise TransientError("rate_limit")
        mock_model = "judge" if request.stage == "judge" else request.model
        content = super().complete(request._replace(model=mock_model))
        return Completion(
            content, len(request.user), _hash_to_int(message_hash, request.model) % 1000
        )


class FlakyMockClient:
    """Fails 30% of attempts with a retryable error and another 10% with a non-retryable one."""

    def complete(self, request: ChatRequest) -> str:
        message_hash = md5(request.user.encode(), usedforsecurity=False)
        fault_bucket = _hash_to_int(message_hash, f"try{request.attempt}") % 10
        if fault_bucket in _TRANSIENT_FAULTS:
            raise TransientError(_TRANSIENT_FAULTS[fault_bucket])
        if fault_bucket == 3:
            raise RuntimeError("rejected")
        return message_hash.hexdigest()
