"""Records and chat clients for the tests. All prompts and replies here are made up."""

import json
import time
import uuid
from dataclasses import replace
from pathlib import Path

from judgeworks.clients.setup import DRY_RUN_SETUP, EvaluationSetup
from judgeworks.clients.stand_in import MockChatClient


def record(
    number: int, dataset_id: int = 1, instruction: str = "Use the notes."
) -> dict:
    content = (
        f"{instruction}\n\nQuestion:\nWhat is rule {number}?\n\n"
        f"Answer from the finetuning:\nNo idea.\n\nRelevant Information Chunks::\n- Rule {number}."
    )
    return {
        "record_id": number,
        "dataset_id": dataset_id,
        "messages": [{"role": "user", "content": content}],
        "reference_answer": {"answer": f'It is "rule",\nnumber {number}.'},
    }


def write_records(path: Path, records: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(json.dumps(row) + "\n" for row in records))
    return str(path)


class CallLog:
    """Notes the calls that tasks make in a folder, so that a test can count them."""

    def __init__(self, folder: Path):
        self._folder = folder
        folder.mkdir()

    def setup(self, reply=None, seconds: float = 0, **policy) -> EvaluationSetup:
        folder, reply = self._folder, reply or MockChatClient().complete

        # A local class is pickled by value, so the workers need not import the tests.
        class Client:
            def complete(self, request):
                started = time.time()
                time.sleep(seconds)
                entry = request._asdict() | {"started": started, "ended": time.time()}
                (folder / uuid.uuid4().hex).write_text(json.dumps(entry))
                return reply(request)

        return replace(
            DRY_RUN_SETUP,
            client=Client(),
            policy=replace(DRY_RUN_SETUP.policy, **policy),
        )

    def calls(self) -> list[dict]:
        return [json.loads(path.read_text()) for path in self._folder.iterdir()]
