"""Persist trained models and their evaluation metrics."""

import logging
from collections.abc import Mapping
from typing import TypeVar

from pyspark.ml import Model

from sleetmart.operators.checkpoints import create_small_dataframe
from sleetmart.storage.staging import TableFolder

log = logging.getLogger(__name__)

# Models are trained on the years before this one and evaluated on the rest.
HELD_OUT_YEAR = 2017

AnyModel = TypeVar("AnyModel", bound=Model)


def save_and_reload_model(model: AnyModel, tables: TableFolder, name: str) -> AnyModel:
    """Save a model and return the reloaded copy, so that scores always come from the persisted model."""
    path = (tables.folder / f"{name}_model").claim().path
    model.write().overwrite().save(path)
    return type(model).load(path)


def report_metrics(
    metrics: Mapping[str, float | None], tables: TableFolder, name: str
) -> None:
    """Log a model's held-out metrics and write them to a single-row table alongside the model."""
    log.info("Held-out quality of the %s model: %s", name, metrics)
    values = [None if value is None else float(value) for value in metrics.values()]
    schema = ", ".join(f"{metric} double" for metric in metrics)
    tables.replace(
        f"{name}_quality", create_small_dataframe(tables.folder.spark, [values], schema)
    )
