"""Train and apply the model that ranks pairs by their probability of being confirmed."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdercheck.operators import scoring
from holdercheck.scratch import materialize, materialize_with_aggregates
from holdercheck.sources.tables import TableSnapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """Scores for the units outside the training set, and the holdout ROC AUC (``None`` unless both labels occur)."""

    scores: DataFrame
    holdout_auc: float | None


def train_model(
    tables: TableSnapshot, cutoff: datetime, model_path: str
) -> TrainingResult:
    """Train on the units first checked before ``cutoff`` and save the model to a new folder."""
    features_df = materialize(
        scoring.with_cohorts(_build_unit_features(tables), tables["attempts"], cutoff)
    )
    scoring.train(features_df.filter("cohort = 'training'")).save(model_path)

    # Reload the saved model so the holdout is scored exactly as new data will be.
    model = PipelineModel.load(model_path)
    scores_df, holdout_stats = materialize_with_aggregates(
        scoring.score(model, features_df.filter("cohort <> 'training'")),
        has_both_labels=F.expr("min(label) < max(label)"),
    )
    auc = None
    if holdout_stats["has_both_labels"]:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_active").evaluate(
            scores_df.filter("cohort = 'holdout'")
        )
    log.info("stored the model in %s; its holdout ROC AUC is %s", model_path, auc)
    return TrainingResult(scores_df.select("unit_id", "cohort", "p_active"), auc)


def score_units(tables: TableSnapshot, model_path: str) -> DataFrame:
    """Return ``unit_id`` and ``p_active`` for every unit, including those added after the model was trained."""
    return scoring.score(PipelineModel.load(model_path), _build_unit_features(tables))


def _build_unit_features(tables: TableSnapshot) -> DataFrame:
    return scoring.build_unit_features(
        tables["units"], tables["customers"], tables["addresses"], tables["phones"]
    )
