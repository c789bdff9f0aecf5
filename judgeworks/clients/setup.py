"""Model configuration for an evaluation."""

from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from judgeworks.clients.calling import CallPolicy
from judgeworks.clients.prompts import ANSWER_PROMPT, RUBRIC_PROMPT
from judgeworks.clients.protocol import ChatClient
from judgeworks.clients.stand_in import MockChatClient
from judgeworks.functions.sections import DEFAULT_MARKERS, SectionMarkers
from judgeworks.vocabulary import DEPLOYMENT_COLUMNS


@dataclass(frozen=True)
class EvaluationSetup:
    """Client, models, prompts and call policy. ``judge_model`` defaults to the base model.

    A model is either a fixed name or a column of per-record model names.
    """

    client: ChatClient
    ft_model: str | Column
    base_model: str | Column
    judge_model: str | None = None
    answer_prompt: str = ANSWER_PROMPT
    judge_prompt: str = RUBRIC_PROMPT
    policy: CallPolicy = CallPolicy()
    markers: SectionMarkers = DEFAULT_MARKERS

    @property
    def answering_models(self) -> dict[str, str | Column]:
        """Mapping from each answer generation stage to its model."""
        return {"ft": self.ft_model, "base": self.base_model}

    @property
    def judge(self) -> str | Column:
        """The judge model, falling back to the base model."""
        return self.judge_model or self.base_model

    def with_run_deployments(self) -> "EvaluationSetup":
        """Return a copy that reads model names from each record's run deployment columns."""
        ft_model, base_model = map(col, DEPLOYMENT_COLUMNS)
        return replace(self, ft_model=ft_model, base_model=base_model)


# Mock clients have no rate limits, so they run on every task slot without throttling.
UNTHROTTLED_POLICY = CallPolicy(max_workers=None, pause_seconds=0, retry_wait_seconds=0)
DRY_RUN_SETUP = EvaluationSetup(
    MockChatClient(), "ft", "base", "judge", policy=UNTHROTTLED_POLICY
)
