"""Tracking of model evaluation metrics."""

import logging
from collections.abc import Mapping

from tillhouse.sources.catalog import MODEL_SCORES
from tillhouse.sources.inputs import create_literal_df
from tillhouse.sources.manifests import WriteResult
from tillhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def report_scores(
    warehouse: Warehouse, model: str, scores: Mapping[str, float | None]
) -> WriteResult:
    """Log a model's scores and append them to the model scores table."""
    logger.info(
        "%s: %s",
        model,
        ", ".join(f"{metric} = {value}" for metric, value in scores.items()),
    )
    rows = [(model, metric, value) for metric, value in scores.items()]
    return warehouse.table(MODEL_SCORES).append(
        create_literal_df(warehouse.spark, ["model", "measure", "value"], rows)
    )
