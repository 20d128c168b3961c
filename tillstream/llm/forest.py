"""A random forest trained with MLlib and evaluated as a plain SQL expression."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")


class Node(NamedTuple):
    """A tree node with children `low` and `high`. A leaf points to itself and predicts `vote`."""

    feature: int
    threshold: float
    low: int
    high: int
    vote: int


@dataclass(frozen=True)
class Forest:
    """A random forest stored as a flat list of nodes and the index of each tree's root."""

    nodes: Sequence[Node]
    roots: Sequence[int]
    depth: int

    def vote_share(self, features_col: str) -> Column:
        """Return the fraction of trees that predict 1 for the `array<double>` column `features_col`.

        One short expression traverses the trees as array literals, so tree size does not bloat codegen.
        """
        feature, threshold, low, high, vote = (
            _sql_array_literal(values) for values in zip(*self.nodes)
        )
        next_node = f"if({features_col}[{feature}[at]] <= {threshold}[at], {low}[at], {high}[at])"
        leaf = f"aggregate({_sql_array_literal(range(self.depth))}, root, (at, level) -> {next_node})"
        votes = f"aggregate({_sql_array_literal(self.roots)}, 0, (votes, root) -> votes + {vote}[{leaf}])"
        return F.expr(votes) / len(self.roots)


def fit_forest(
    examples: DataFrame, trees: int = 25, depth: int = 8, seed: int = 0
) -> Forest:
    """Train a random forest on `features` (an array of doubles) and `label` (0 or 1)."""
    classifier = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    model = classifier.fit(
        examples.select(array_to_vector("features").alias("features"), "label")
    )
    nodes: list[Node] = []
    tree_dumps = (tree.toDebugString.splitlines()[1:] for tree in model.trees)
    return Forest(
        nodes, [_parse_tree(iter(lines), nodes) for lines in tree_dumps], depth
    )


def _parse_tree(lines: Iterator[str], nodes: list[Node]) -> int:
    """Parse a tree's `toDebugString` lines, append its nodes and return the root's index."""
    line = next(lines)
    if split := _SPLIT_PATTERN.search(line):
        low = _parse_tree(lines, nodes)
        next(lines)
        nodes.append(
            Node(int(split[1]), float(split[2]), low, _parse_tree(lines, nodes), 0)
        )
    else:
        nodes.append(Node(0, 0.0, len(nodes), len(nodes), int(float(line.split()[-1]))))
    return len(nodes) - 1


def _sql_array_literal(values: Sequence[int | float]) -> str:
    literals = (
        f"{value}D" if isinstance(value, float) else str(value) for value in values
    )
    return f"array({', '.join(literals)})"
