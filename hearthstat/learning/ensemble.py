"""Additive decision tree ensembles, loaded from a table with one row per node.

All tree models are persisted as a node table with these columns: ``tree_no``, ``node_no`` (0 is the root),
``left_no`` and ``right_no`` (-1 for a leaf), ``feature``, ``threshold`` (lower values go left),
``leaf_value``, ``cover`` (the number of training rows that reached the node) and ``gain``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hearthstat.learning.batches import apply_scalar_udf
from hearthstat.operators.columns import derive_columns
from hearthstat.sources.inputs import SCHEMAS

# The model is serialized to every executor, at about 50 bytes per node.
MAX_MODEL_NODES = 5_000_000


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node. ``feature`` is an index into the feature array."""

    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    gain: np.ndarray | None = None

    def predict(self, columns: np.ndarray, max_depth: float = np.inf) -> np.ndarray:
        """Predict each row using at most ``max_depth`` splits. ``columns`` is shaped (features, rows)."""
        node_dtype = np.min_scalar_type(len(self.left)).type

        def traverse(node: int, depth: int) -> np.ndarray:
            if self.left[node] < 0 or depth >= max_depth:
                return node_dtype(node)
            goes_left = (columns[self.feature[node]] < self.threshold[node]).view(
                np.uint8
            )
            left = traverse(self.left[node], depth + 1)
            right = traverse(self.right[node], depth + 1)
            # Branchless select, which is several times faster than np.where.
            return right ^ goes_left * (left ^ right)

        return np.broadcast_to(self.value.take(traverse(0, 0)), columns.shape[1])


@dataclass(frozen=True)
class TreeEnsemble:
    """A model whose output is the sum of its trees' leaf values."""

    names: tuple[str, ...]
    trees: tuple[Tree, ...]

    def predict(
        self, features: np.ndarray, trees: int | None = None, max_depth: float = np.inf
    ) -> np.ndarray:
        """Predict from a feature matrix, optionally using only the first ``trees`` trees truncated at ``max_depth``."""
        columns = np.ascontiguousarray(features.T)
        return sum(
            (tree.predict(columns, max_depth) for tree in self.trees[:trees]),
            np.zeros(len(features)),
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the model's raw output as a ``score`` column."""
        return rows.withColumn("score", apply_scalar_udf(self.predict))


@dataclass(frozen=True)
class TreeModel:
    """A tree, forest or boosted model. ``link`` is a SQL expression mapping the raw ``score`` to the model's output.

    ``alike`` is true for forests, whose trees count equally, unlike boosted trees, whose contributions diminish.
    """

    spark: SparkSession
    ensemble: TreeEnsemble
    link: str
    alike: bool = False

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``score``: a classifier's probability of class 1, or a regressor's prediction."""
        return derive_columns(self.ensemble.score(rows), score=self.link)

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain, or its mean per-tree share if ``alike`` is set."""
        names = self.ensemble.names
        total_gains = np.zeros(len(names))
        for tree in self.ensemble.trees:
            gains = np.bincount(
                tree.feature[tree.left >= 0], tree.gain[tree.left >= 0], len(names)
            )
            total_gains += gains / (gains.sum() or 1) if self.alike else gains
        return dict(zip(names, (total_gains / (total_gains.sum() or 1)).tolist()))

    @property
    def node_table(self) -> DataFrame:
        """The ensemble in its persisted format, with one row per node."""
        node_counts = [len(tree.left) for tree in self.ensemble.trees]
        nodes = Tree(*map(np.concatenate, zip(*self.ensemble.trees)))
        feature_names = np.where(
            nodes.left < 0, "", np.array(self.ensemble.names, object)[nodes.feature]
        )
        id_columns = np.repeat(
            np.arange(len(node_counts)), node_counts
        ), np.concatenate(list(map(np.arange, node_counts)))
        schema = StructType.fromDDL(SCHEMAS["model_nodes"])
        return self.spark.createDataFrame(
            pa.table(
                [*id_columns, *nodes._replace(feature=feature_names)], schema.names
            ),
            schema,
        )


def check_node_limit(num_nodes: int) -> int:
    """Return ``num_nodes``, or raise ``ValueError`` if the model is too large to send to executors."""
    if num_nodes > MAX_MODEL_NODES:
        raise ValueError(f"the model has more than {MAX_MODEL_NODES} nodes")
    return num_nodes


def load_ensemble(nodes_df: DataFrame, names: Sequence[str]) -> TreeEnsemble:
    """Load an ensemble from a node table. Fails if it exceeds the node limit or splits on features not in ``names``."""
    nodes_pdf = nodes_df.limit(MAX_MODEL_NODES + 1).toArrow().to_pandas()
    if len(nodes_pdf) > MAX_MODEL_NODES:
        raise ValueError(f"the model has more than {MAX_MODEL_NODES} nodes")
    if unknown := set(nodes_pdf.feature[nodes_pdf.left_no >= 0]) - set(names):
        raise ValueError(
            f"the model splits on unknown features: {', '.join(sorted(unknown))}"
        )
    nodes_pdf = nodes_pdf.sort_values(["tree_no", "node_no"])
    nodes_pdf["feature"] = pd.Index(names).get_indexer(nodes_pdf.feature)
    tree_starts = np.flatnonzero(nodes_pdf.node_no == 0)
    columns = (
        "node_no",
        "left_no",
        "right_no",
        "feature",
        "threshold",
        "leaf_value",
        "cover",
        "gain",
    )
    trees = [
        Tree(
            *(
                np.where(child_ids < 0, -1, np.searchsorted(node_ids, child_ids))
                for child_ids in (left, right)
            ),
            *node_attrs,
        )
        for node_ids, left, right, *node_attrs in zip(
            *(np.split(nodes_pdf[name].to_numpy(), tree_starts)[1:] for name in columns)
        )
    ]
    return TreeEnsemble(tuple(names), tuple(trees))
