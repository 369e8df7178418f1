"""Save and load a fitted model as a single JSON file, so that later batches of a corpus are scored by the same model.

Supports ``PiiModel``, ``SecretModel`` and ``ToxicityModel``. A file contains only names and numbers, so it is
human-readable and easy to diff, and loading it executes no code.
"""

from dataclasses import fields, is_dataclass
from typing import Any, TypeVar, get_type_hints

import numpy as np
from pyspark.sql import SparkSession

from latecast.sources.folders import exists, read_json, write_json

Model = TypeVar("Model")


def save_model(spark: SparkSession, model: object, path: str) -> None:
    """Write a model to any file system that Spark can access. An existing file is never overwritten."""
    if exists(spark, path):
        raise FileExistsError(
            f"{path} exists already; store each version of a model in a file of its own"
        )
    write_json(spark, path, {"model": type(model).__name__, "fields": _to_json(model)})


def load_model(spark: SparkSession, model_class: type[Model], path: str) -> Model:
    """Load a ``model_class`` instance, which produces exactly the same scores as it did before it was saved."""
    payload = read_json(spark, path)
    if payload.get("model") != model_class.__name__:
        raise ValueError(f"{path} holds no {model_class.__name__}")
    return _from_json(model_class, payload["fields"])


def _to_json(value: Any) -> Any:
    if is_dataclass(value):
        return {
            field.name: _to_json(getattr(value, field.name)) for field in fields(value)
        }
    if isinstance(value, np.ndarray):
        return {"type": value.dtype.name, "values": value.tolist()}
    return value


def _from_json(target_type: type, value: Any) -> Any:
    if is_dataclass(target_type):
        return target_type(
            **{
                name: _from_json(hint, value[name])
                for name, hint in get_type_hints(target_type).items()
            }
        )
    if target_type is np.ndarray:
        return np.array(value["values"], value["type"])
    return value
