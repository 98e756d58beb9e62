"""Persistence of fitted models in the warehouse.

Each model is stored as one small table with a row per field: arrays as doubles, everything else as
JSON. This means it is replaced atomically, Spark can query it, and loading it never executes stored
code. Fields that grow with the data are DataFrames, which are first written to separate tables.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import fields, is_dataclass

import numpy as np
from pyspark.sql import DataFrame

from criticlens.errors import NotFittedError
from criticlens.models.detector import Detector, ReviewDetector
from criticlens.models.forest import IsolationForest
from criticlens.models.linear import ScoreModel, SentimentModel
from criticlens.models.manifold import ManifoldLayout
from criticlens.models.scaling import BiasScale, Scaler
from criticlens.models.text_channels import LatentSpace, PrincipalAxes
from criticlens.models.vectoriser import Vectoriser
from criticlens.sources.tables import create_local_dataframe
from criticlens.sources.warehouse import Table, Warehouse

_SCHEMA = "path string, description string, numbers array<double>"
_CLASSES = {
    cls.__name__: cls
    for cls in (
        BiasScale,
        Detector,
        IsolationForest,
        LatentSpace,
        ManifoldLayout,
        PrincipalAxes,
        ReviewDetector,
        Scaler,
        ScoreModel,
        SentimentModel,
        Vectoriser,
    )
}


def _table(warehouse: Warehouse, name: str) -> Table:
    return warehouse.table(f"models/{name}")


def has_model(warehouse: Warehouse, name: str) -> bool:
    """Return whether a model with this name has been saved."""
    return _table(warehouse, name).exists()


def save_model(warehouse: Warehouse, name: str, model: object) -> None:
    """Save a model and its nested components, overwriting any model with the same name."""

    def serialise(
        path: str, value: object
    ) -> Iterator[tuple[str, dict, np.ndarray | None]]:
        if is_dataclass(value):
            yield path, {"class": type(value).__name__}, None
            for field in fields(value):
                yield from serialise(f"{path}.{field.name}", getattr(value, field.name))
        elif isinstance(value, DataFrame):
            table_name = f"model_parts/{name}-{uuid.uuid4().hex}"
            warehouse.table(table_name).replace(value)
            yield path, {"table": table_name}, None
        elif isinstance(value, np.ndarray):
            meta = {"shape": value.shape, "type": value.dtype.name}
            yield path, meta, value.ravel().astype(float)
        else:
            yield path, {"value": value}, None

    rows = [
        (path, json.dumps(meta), data) for path, meta, data in serialise("model", model)
    ]
    _table(warehouse, name).replace(
        create_local_dataframe(warehouse.spark, rows, _SCHEMA).coalesce(1)
    )


def load_model(warehouse: Warehouse, name: str):
    """Load a saved model by name."""
    if not has_model(warehouse, name):
        raise NotFittedError(
            f"No model '{name}' is stored in {warehouse.root}; train it first."
        )
    model_table = _table(warehouse, name).read().toArrow()
    fields_by_path = {
        path.as_py(): (json.loads(meta.as_py()), data)
        for path, meta, data in zip(*model_table.columns)
    }

    def deserialise(path: str):
        meta, data = fields_by_path[path]
        if "class" in meta:
            cls = _CLASSES[meta["class"]]
            return cls(
                **{
                    field.name: deserialise(f"{path}.{field.name}")
                    for field in fields(cls)
                }
            )
        if "table" in meta:
            return warehouse.read(meta["table"])
        if "shape" in meta:
            return data.values.to_numpy().astype(meta["type"]).reshape(meta["shape"])
        return (
            tuple(meta["value"]) if isinstance(meta["value"], list) else meta["value"]
        )

    return deserialise("model")
