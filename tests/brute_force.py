"""Brute-force reference implementations of the distributed algorithms."""

import statistics
from collections.abc import Hashable, Iterable

import pandas as pd

from mansard.specifications import load_specification
from tests.comparison import run_sql


def run_specification(name: str, data_dir: str) -> pd.DataFrame:
    """Run the named SQL specification and return its result as a pandas DataFrame."""
    return run_sql(load_specification(name), data_dir).to_pandas(date_as_object=False)


def clip(values: list[float]) -> tuple[list[float], int]:
    """Iteratively clip at 3 sigma; return inliers and the number of passes that removed values."""
    n_passes = 0
    while True:
        mean, threshold = statistics.fmean(values), 3 * statistics.pstdev(values) + 1e-9
        inliers = [value for value in values if abs(value - mean) <= threshold]
        if len(inliers) == len(values):
            return inliers, n_passes
        values, n_passes = inliers, n_passes + 1


def find_components(edges: Iterable[tuple]) -> dict[Hashable, Hashable]:
    """Map each node to the smallest node in its connected component."""
    components: dict[Hashable, set] = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance in code points."""
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        row = [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]
