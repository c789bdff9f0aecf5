"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from judgeworks.plans.calls import queries as calls
from judgeworks.plans.comparisons import queries as comparisons
from judgeworks.plans.evaluation import queries as evaluation
from judgeworks.plans.models import queries as models
from judgeworks.plans.records import queries as records
from judgeworks.plans.replies import queries as replies
from judgeworks.plans.saved_runs import queries as saved_runs
from judgeworks.plans.scores import queries as scores

_QUERY_MODULES = (
    records,
    replies,
    evaluation,
    scores,
    comparisons,
    saved_runs,
    calls,
    models,
)


def named_queries() -> dict[str, Callable]:
    """Return all query functions keyed by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
    }
