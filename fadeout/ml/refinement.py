"""Stepwise feature selection: add or drop a feature, retrain, and keep the change if F1 improves."""

import itertools
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame

from fadeout.ml.encoding import slot_names
from fadeout.ml.metrics import classification_metrics
from fadeout.ml.models import build_classifier, train_model
from fadeout.ml.selection import cross_validate, scored_cases
from fadeout.ml.splits import Split
from fadeout.session import create_small_df

# Number of feature removals to evaluate in parallel once there are no candidates left to add.
_DROPS_PER_STEP = 4


@dataclass
class Trial:
    """One change to the feature set and the cross-validated F1 of the resulting ``features``."""

    step: int
    action: str
    feature: str | None
    features: frozenset[str]
    cv_f1: float | None = None
    accepted: bool = False


@dataclass(frozen=True)
class Refinement:
    """Feature selection result: all trials in order and the ``model`` of the last accepted one."""

    trials: list[Trial]
    target_f1: float
    model: PipelineModel

    @property
    def final(self) -> Trial:
        return [trial for trial in self.trials if trial.accepted][-1]

    def report(self, split: Split) -> DataFrame:
        """Return one row per trial, with ``test_f1`` and ``ended_by`` set only on the final one."""
        test_f1 = (
            classification_metrics(scored_cases(self.model, split.test)).first().f1
        )
        stop_reason = (
            "target met"
            if self.final.cv_f1 >= self.target_f1
            else "no change left to try"
        )
        rows = (
            {
                **vars(trial),
                "feature_count": len(trial.features),
                "features": ", ".join(sorted(trial.features)),
                "target_met": trial.cv_f1 >= self.target_f1,
                "is_final": trial is self.final,
                "test_f1": test_f1 if trial is self.final else None,
                "ended_by": stop_reason if trial is self.final else None,
            }
            for trial in self.trials
        )
        return create_small_df(
            split.users.sparkSession,
            rows,
            "step int, action string, feature string, feature_count int, features string, "
            "cv_f1 double, accepted boolean, target_met boolean, is_final boolean, "
            "test_f1 double, ended_by string",
        )


def refine_features(
    split: Split,
    candidates: Collection[str],
    target_f1: float = 0.87,
    num_folds: int = 3,
) -> Refinement:
    """Select random forest features stepwise until the cross-validated F1 reaches ``target_f1``.

    The search starts with all features except ``candidates``. Each step evaluates adding the most
    important untried candidate and dropping the least important untried feature; later steps
    evaluate several drops. The best change is accepted if it improves F1, and other improving
    changes are requeued. If the target is not met, the search ends once all changes are exhausted.
    """
    feature_names = slot_names(split.train)
    importances = dict(
        zip(
            feature_names,
            train_model(split, "rf").stages[-1].featureImportances.toArray(),
        )
    )
    ranked = sorted(feature_names, key=importances.get)
    to_add = [name for name in ranked if name in candidates]
    to_drop = [name for name in reversed(ranked) if name not in candidates]

    def build_pipeline(trial: Trial) -> Pipeline:
        indices = sorted(map(feature_names.index, trial.features))
        slicer = VectorSlicer(
            inputCol="features", outputCol="chosen_features", indices=indices
        )
        return Pipeline(
            stages=[slicer, build_classifier("rf", featuresCol="chosen_features")]
        )

    def evaluate_and_select_best(trials: list[Trial]) -> Trial:
        for trial, cv_f1 in zip(
            trials, cross_validate(split, build_pipeline, trials, num_folds)
        ):
            trial.cv_f1 = cv_f1
        return max(trials, key=lambda trial: trial.cv_f1)

    history = [Trial(0, "start", None, frozenset(to_drop), accepted=True)]
    current = evaluate_and_select_best(history)
    for step in itertools.count(1):
        trials = []
        if to_add:
            name = to_add.pop()
            trials.append(Trial(step, "add", name, current.features | {name}))
        max_trials = 2 if trials else _DROPS_PER_STEP
        while to_drop and len(current.features) > 1 and len(trials) < max_trials:
            name = to_drop.pop()
            trials.append(Trial(step, "drop", name, current.features - {name}))
        if current.cv_f1 >= target_f1 or not trials:
            break
        best = evaluate_and_select_best(trials)
        history += trials
        for trial in trials:
            if trial is not best and trial.cv_f1 > current.cv_f1:
                (to_add if trial.action == "add" else to_drop).append(trial.feature)
        if best.cv_f1 > current.cv_f1:
            best.accepted = True
            current = best
    final_model = build_pipeline(current).fit(split.train)
    return Refinement(
        history, target_f1, PipelineModel([split.encoder, *final_model.stages])
    )
