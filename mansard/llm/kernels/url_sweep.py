"""Match URLs to rules in a single pass over a sorted range containing both."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class _Rule(NamedTuple):
    """A URL rule. When several match, the greatest in tuple order takes precedence."""

    length: int
    host_length: int
    name: str | None
    verdict: str | None


_NO_RULE = _Rule(-1, -1, None, None)


class _HostRules:
    """Rules for one host, active while the host's key is a prefix of the current row's key."""

    def __init__(self, key: str):
        self.key = key
        self._by_path: dict[str, _Rule] = {}
        self._path_lengths: set[int] = set()

    def add(self, host: str, path: str, verdict: str) -> None:
        self._by_path[path] = _Rule(len(host + path), len(host), host + path, verdict)
        self._path_lengths.add(len(path))

    def best_rule(self, path: str) -> _Rule:
        return max(
            self._by_path.get(path[:length], _NO_RULE) for length in self._path_lengths
        )


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find the most specific matching rule for each URL.

    Input must be sorted by ``key``, with rules (rows that have a ``verdict``) first within a key.
    """
    host_stack: list[_HostRules] = []
    for batch in batches:
        matches = []
        columns = (
            batch[name].to_pylist() for name in ("key", "host", "path", "verdict")
        )
        for key, host, path, verdict in zip(*columns):
            while host_stack and not key.startswith(host_stack[-1].key):
                host_stack.pop()
            if verdict is None:
                matches.append(
                    max(
                        (rules.best_rule(path) for rules in host_stack),
                        default=_NO_RULE,
                    )
                )
                continue
            if not host_stack or host_stack[-1].key != key:
                host_stack.append(_HostRules(key))
            host_stack[-1].add(host, path, verdict)
        yield (
            batch.select(["row", "host", "path"])
            .filter(batch["verdict"].is_null())
            .append_column(
                "rule", pa.array([rule.name for rule in matches], pa.string())
            )
            .append_column(
                "verdict", pa.array([rule.verdict for rule in matches], pa.string())
            )
        )
