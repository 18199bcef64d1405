"""A random forest trained with Spark ML and compiled to a SQL expression for inference."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NODE_PATTERN = re.compile(
    r"If \(feature (?P<feature>\d+) <= (?P<limit>\S+)\)|Predict: (?P<vote>\d)"
)


def _tree_to_sql(nodes: Iterator[re.Match]) -> str:
    """Consume the next subtree from a preorder node iterator and return SQL for its prediction."""
    node = next(nodes)
    if node["vote"]:
        return node["vote"]
    split_condition = f"{{features}}[{node['feature']}] <= {node['limit']}D"
    return f"IF({split_condition}, {_tree_to_sql(nodes)}, {_tree_to_sql(nodes)})"


@dataclass(frozen=True)
class Forest:
    """Decision trees as SQL expressions. Unlike a Spark ML model, they can score array elements."""

    trees: tuple[str, ...]

    @classmethod
    def fit(cls, train_df: DataFrame, n_trees: int, max_depth: int) -> "Forest":
        """Train a forest to predict the boolean ``label`` from the ``features`` array."""
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=0
        )
        model = classifier.fit(
            train_df.select(
                array_to_vector(F.col("features")).alias("features"),
                F.col("label").cast("double"),
            )
        )
        nodes = _NODE_PATTERN.finditer(model.toDebugString)
        return cls(tuple(_tree_to_sql(nodes) for _ in range(n_trees)))

    def share_sql(self, features_sql: str) -> str:
        """Return SQL for the fraction of trees that vote true, given SQL for the feature array."""
        return f"({' + '.join(self.trees)}) / {len(self.trees)}".format(
            features=features_sql
        )
