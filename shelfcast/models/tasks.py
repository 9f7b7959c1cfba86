"""Training task definitions: the model family, label and features of each, and their order.

Tasks are grouped into *stages*. The tasks of a stage are independent of each other, and may use
the predictions of earlier stages as features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from shelfcast.columns import label, prediction_col_name
from shelfcast.settings import Settings


@dataclass(frozen=True)
class Task:
    """One model family trained on one label, once per fold. Meta tasks set ``base_family``.

    The last ``chained_inputs`` entries of ``inputs`` are the family's earlier-step predictions.
    """

    family: str
    measure: str
    step: int
    inputs: Sequence[str]
    output: str
    base_family: str | None = None
    chained_inputs: int = 0

    @property
    def level(self) -> str:
        """The task's level in the stacked ensemble: base or meta."""
        return "base" if self.base_family is None else "meta"

    @property
    def label(self) -> str:
        """The name of the label column."""
        return label(self.measure, self.step)

    @property
    def path(self) -> str:
        """The directory of the task's models, relative to the model root."""
        suffix = "" if self.base_family is None else f"_on_{self.base_family}"
        return f"{self.level}/{self.family}{suffix}/{self.measure}/step_{self.step}"

    def model_path(self, fold: int) -> str:
        """Return the relative path of the given fold's model."""
        return f"{self.path}/fold_{fold}"


Stages = Sequence[Sequence[Task]]


def demand_task(
    family: str, feature_cols: Sequence[str], output_col: str, settings: Settings
) -> Task:
    """Build a task that predicts final-step demand directly from the features."""
    return Task(family, settings.demand, settings.final_step, feature_cols, output_col)


def horizon_stages(
    family: str,
    measures: Sequence[str],
    feature_cols: Sequence[str],
    horizon: int,
    chained: bool = True,
    prefix: str = "",
) -> Stages:
    """Build a task per measure and step, with the output ``<prefix><measure>_preds_<step>``.

    If ``chained``, each step also uses its measure's predictions for all earlier steps as features.
    """

    def build_task(measure: str, step: int) -> Task:
        chained_cols = [
            prefix + prediction_col_name(measure, h)
            for h in range(step if chained else 0)
        ]
        output_col = prefix + prediction_col_name(measure, step)
        return Task(
            family,
            measure,
            step,
            [*feature_cols, *chained_cols],
            output_col,
            chained_inputs=len(chained_cols),
        )

    stages = [
        [build_task(measure, step) for measure in measures] for step in range(horizon)
    ]
    return stages if chained else [[task for stage in stages for task in stage]]


def meta_tasks(
    base_family: str, feature_cols: Sequence[str], settings: Settings
) -> list[Task]:
    """Build a final-step demand task on the base family's predictions for each other family."""
    demand = settings.demand
    step = settings.final_step
    return [
        Task(
            family,
            demand,
            step,
            feature_cols,
            f"meta_{base_family}_{family}",
            base_family,
        )
        for family in settings.families
        if feature_cols and family != base_family
    ]


def stack_stages(feature_cols: Sequence[str], settings: Settings) -> Stages:
    """Build the ensemble's stages: all families' chains grouped by step, then the meta learners.

    Meta learners use only the final-step predictions of the measures other than demand, so
    they add a causal signal and do not just repeat the base forecast.
    """
    chains, meta_stage = [], []
    for family in settings.families:
        chain = horizon_stages(
            family,
            settings.measures,
            feature_cols,
            settings.horizon,
            prefix=f"{family}_",
        )
        meta_feature_cols = [
            task.output for task in chain[-1] if task.measure != settings.demand
        ]
        chains.append(chain)
        meta_stage += meta_tasks(family, meta_feature_cols, settings)
    base_stages = [
        [task for stage in step_stages for task in stage]
        for step_stages in zip(*chains)
    ]
    return [*base_stages, meta_stage] if meta_stage else base_stages
