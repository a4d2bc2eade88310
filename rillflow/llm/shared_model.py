"""Hand a fitted model to the tasks of a job."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import SparkContext, cloudpickle

from rillflow.workers import ship_by_value

ship_by_value(__name__)


class SharedModel:
    """A model broadcast together with its class, which executors need not have installed.

    Models have a size that their parameters bound, whatever the corpus.
    """

    def __init__(self, context: SparkContext, model: Any):
        self._packed = context.broadcast(cloudpickle.dumps(model))
        self._model = None

    def __getstate__(self) -> dict:
        return {"_packed": self._packed, "_model": None}

    @property
    def value(self) -> Any:
        if self._model is None:
            self._model = pickle.loads(self._packed.value)
        return self._model
