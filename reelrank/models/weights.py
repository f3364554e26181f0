"""Model weights stored as DataFrames."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.arrays import collect_ordered_list
from reelrank.models.networks import ARCHITECTURES, Architecture
from reelrank.operators.encoding import Encoder
from reelrank.operators.vectors import Tensors
from reelrank.runtime import locked_cached_property
from reelrank.sources.tables import LAYERS_SCHEMA

# Per-movie weights a model may store: the id embedding, and the row and bias of a separate output layer.
ITEM_WEIGHTS = ("vec", "out", "bias")


class DenseLayers(NamedTuple):
    """The ``<layer>.weight`` and ``<layer>.bias`` tensors, plus input feature names for the layers that have them."""

    tensors: Tensors
    input_names: dict[str, Sequence[str]]


def _feature_layers(
    item_features: Sequence[str], user_features: Sequence[str]
) -> dict[str, Sequence[str]]:
    return {
        "proj": item_features,
        "user_fc1": user_features,
        "user_gate": user_features,
    }


@dataclass(frozen=True)
class Model:
    """One recommender's weights. A job may omit the tables that it does not use.

    ``layers`` has a row per dense layer; the architecture fixes its size, so it is safe to collect.
    ``items`` (``item_idx, vec`` and optionally ``out, bias``) and, for graph models, ``users``
    (``user_idx, vec``) grow with the data and stay distributed. A saved model also includes its
    index-to-id mappings and the feature ``encoders`` it was trained with.
    """

    name: str
    layers: DataFrame | None
    items: DataFrame | None = None
    users: DataFrame | None = None
    encoders: Mapping[str, Encoder] | None = None

    @classmethod
    def from_shared_tables(
        cls,
        name: str,
        layers: DataFrame | None,
        items: DataFrame | None = None,
        users: DataFrame | None = None,
    ) -> Model:
        """Extract one model from multi-model tables with ``<model>.<layer>`` layers and ``<model>_vec`` columns."""

        def select_model_columns(
            df: DataFrame | None, index_col: str
        ) -> DataFrame | None:
            if df is None or f"{name}_vec" not in df.columns:
                return None
            suffixes = [
                suffix for suffix in ITEM_WEIGHTS if f"{name}_{suffix}" in df.columns
            ]
            return df.select(
                index_col,
                *(F.col(f"{name}_{suffix}").alias(suffix) for suffix in suffixes),
            )

        if layers is not None:
            layers = layers.where(F.col("name").startswith(f"{name}."))
            layers = layers.withColumn("name", F.substr("name", F.lit(len(name) + 2)))
        return cls(
            name,
            layers,
            select_model_columns(items, "item_idx"),
            select_model_columns(users, "user_idx"),
        )

    def with_special_outputs(self, outputs: DataFrame) -> Model:
        """Add the output weights of the special tokens (``token, <model>_out, <model>_bias``) as a layer."""
        weights, biases = (
            collect_ordered_list(F.col(f"{self.name}_{suffix}"), ["token"])
            for suffix in ("out", "bias")
        )
        shape = F.array(F.size(weights), F.size(weights[0]))
        layer = outputs.agg(
            F.lit("special_out"), shape, F.flatten(weights), biases, F.lit(None)
        )
        return replace(
            self, layers=self.layers.where(F.col("name") != "special_out").union(layer)
        )

    @property
    def width(self) -> int:
        return len(self.dense.tensors["user_norm.weight"])

    @property
    def spark(self) -> SparkSession:
        return (self.layers or self.items).sparkSession

    @property
    def architecture(self) -> Architecture:
        return ARCHITECTURES[self.name]

    @locked_cached_property
    def dense(self) -> DenseLayers:
        """The dense layers as arrays. Raises ``ValueError`` if an array's length does not match its layer's shape."""
        dense = DenseLayers({}, {})
        for layer in self.layers.toArrow().to_pandas().to_dict("records"):
            name = layer["name"]
            shape = layer["shape"].tolist()
            for field, expected in {
                "weight": math.prod(shape),
                "bias": shape[0],
                "input_names": shape[-1],
            }.items():
                if layer[field] is not None and len(layer[field]) != expected:
                    raise ValueError(
                        f"{self.name}.{name} has shape {shape} but {len(layer[field])} entries in {field}."
                    )
            dense.tensors[f"{name}.weight"] = (
                layer["weight"].astype(np.float64).reshape(shape)
            )
            if layer["bias"] is not None:
                dense.tensors[f"{name}.bias"] = layer["bias"].astype(np.float64)
            if layer["input_names"] is not None:
                dense.input_names[name] = layer["input_names"].tolist()
        return dense

    def tensors(
        self, item_features: Sequence[str] = (), user_features: Sequence[str] = ()
    ) -> Tensors:
        """Return the dense tensors with their input columns aligned to the given feature names.

        Encodings are fitted on data and may differ from the one the model was trained with.
        Unknown features are ignored and missing features are treated as 0.
        """
        tensors = dict(self.dense.tensors)
        for layer, features in _feature_layers(item_features, user_features).items():
            name_matches = np.array(self.dense.input_names[layer], str)[
                :, None
            ] == np.array(features, str)
            tensors[f"{layer}.weight"] = tensors[f"{layer}.weight"] @ name_matches
        return tensors


def select_layers(tensors: Tensors, *prefixes: str) -> Tensors:
    """Select layers by name prefix, so that tasks receive only the tensors they use."""
    return {
        name: tensor for name, tensor in tensors.items() if name.startswith(prefixes)
    }


def build_layer_table(
    spark: SparkSession,
    tensors: Tensors,
    item_features: Sequence[str],
    user_features: Sequence[str],
) -> DataFrame:
    """Convert dense tensors to a ``Model.layers`` DataFrame."""
    input_names = _feature_layers(item_features, user_features)
    names = [
        name.removesuffix(".weight") for name in tensors if name.endswith(".weight")
    ]
    float_list_type = pa.list_(pa.float32())
    columns = {
        "name": pa.array(names, pa.string()),
        "shape": pa.array(
            [tensors[f"{name}.weight"].shape for name in names], pa.list_(pa.int32())
        ),
        "weight": pa.array([tensors[f"{name}.weight"].ravel() for name in names]).cast(
            float_list_type
        ),
        "bias": pa.array([tensors.get(f"{name}.bias") for name in names]).cast(
            float_list_type
        ),
        "input_names": pa.array(
            [input_names.get(name) for name in names], pa.list_(pa.string())
        ),
    }
    return spark.createDataFrame(pa.table(columns), LAYERS_SCHEMA)
