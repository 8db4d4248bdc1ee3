"""Optimal binary labelling of a small graph using max-flow/min-cut."""

from collections import Counter, deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the cut edges.

    A positive gain is a capacity from the source and a negative gain a capacity to the sink. Edges
    are undirected ``(node, node, weight)`` tuples. Ties resolve to the smallest node set.
    """
    excess = list(gains)
    residual = [Counter() for _ in excess]
    for node_a, node_b, weight in edges:
        residual[node_a][node_b] += weight
        residual[node_b][node_a] += weight

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                # No later augmentation can connect these nodes to the sink, so don't revisit them.
                for node in parents:
                    on_source_side[node] = True
                continue
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path)
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int, excess: list[int], residual: list[Counter], on_source_side: list[bool]
) -> tuple[dict[int, int], int | None]:
    """Return the BFS parent map and the nearest node with residual sink capacity, if any."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        if excess[node] < 0:
            return parents, node
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                queue.append(neighbour)
    return parents, None
