"""Store a model's predictions together with their evaluation metrics."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from stopwise.session import save_with_metrics
from stopwise.storage.files import Folder

log = logging.getLogger(__name__)


class ScoredPredictions(NamedTuple):
    """Predictions and the named aggregate expressions that evaluate the model and its baseline."""

    predictions: DataFrame
    measures: dict[str, Column]

    def scores(self) -> dict[str, float | None]:
        """Compute the metrics and return their values by name."""
        agg_exprs = [metric.alias(name) for name, metric in self.measures.items()]
        return self.predictions.agg(*agg_exprs).first().asDict()

    def publish(self, path: str) -> DataFrame:
        """Write ``predictions`` and ``scores.json`` to ``path``, and read the predictions back."""
        predictions, scores = save_with_metrics(
            self.predictions, f"{path}/predictions", **self.measures
        )
        Folder(predictions.sparkSession, path).publish_text(
            "scores.json", json.dumps(scores)
        )
        log.info("scores of the predictions in %s: %s", path, scores)
        return predictions
