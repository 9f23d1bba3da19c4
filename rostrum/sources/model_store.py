"""Persist fitted models so that every run of a job scores with the same model."""

import uuid
from collections.abc import Callable
from typing import Protocol, TypeVar

from pyspark.sql import SparkSession

from rostrum.sources.files import create_marker, glob_paths


class _Savable(Protocol):
    def save(self, path: str) -> None: ...


Model = TypeVar("Model", bound=_Savable)


def load_or_fit(
    spark: SparkSession,
    model_dir: str,
    load: Callable[[str], Model],
    fit: Callable[[], Model | None],
) -> Model | None:
    """Load the model from ``model_dir``, fitting and saving one first if needed. Incomplete saves are ignored."""
    marker_glob = f"{model_dir}/*/_SAVED"
    if not glob_paths(spark, marker_glob):
        model = fit()
        if model is None:
            return None
        path = f"{model_dir}/{uuid.uuid4().hex}"
        model.save(path)
        create_marker(spark, f"{path}/_SAVED")
    return load(glob_paths(spark, marker_glob)[0].rpartition("/")[0])
