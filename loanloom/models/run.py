"""A model run: a trained forest and the feature encoding it was trained with."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timezone

from loanloom.models.encoding import Encoding, Feature
from loanloom.models.forest import Forest

DEFAULT_EXPERIMENT = "loan_default"

# Values logged for a run, grouped into sections such as parameters and test metrics.
RunMetrics = Mapping[str, Mapping[str, float | None]]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, as stored in the registry."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True, eq=False)
class ModelRun:
    """The model artifacts needed for scoring, along with their training metadata.

    `started_at` is the deployment time: the run serves requests received from then on.
    """

    encoding: Encoding
    forest: Forest
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    experiment: str = DEFAULT_EXPERIMENT
    started_at: datetime = field(default_factory=utc_now)
    facts: RunMetrics = field(default_factory=dict)

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.encoding]

    @property
    def used_inputs(self) -> list[Feature]:
        """The features used in any split. Only these can affect a score."""
        return [self.encoding[i] for i in self.forest.used_features]

    def successor(
        self, forest: Forest, experiment: str, metrics: RunMetrics
    ) -> ModelRun:
        """Create a child run with a new forest, the same encoding and split, and this run as parent."""
        inherited = {
            "split": self.facts.get("split", {}),
            "made_from": {self.run_id: None},
        }
        return ModelRun(
            self.encoding, forest, experiment=experiment, facts={**inherited, **metrics}
        )
