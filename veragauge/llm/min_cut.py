"""Binary labelling of a small graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    Ties between minimum cuts go to the one with the smallest source side.

    Args:
        terminal_capacities: Capacity of each node's edge from the source or, if negative, to the
            sink.
        edges: Undirected ``(node, node, capacity)`` edges.

    Flow is pushed along shortest augmenting paths. If a search fails to reach the sink, none of the
    nodes it visited can ever reach it, so later searches skip them.
    """
    excess = list(terminal_capacities)
    source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            parents, frontier = {start: start}, deque([start])
            while frontier and excess[frontier[0]] >= 0:
                node = frontier.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in parents
                        and not source_side[neighbour]
                    ):
                        parents[neighbour] = node
                        frontier.append(neighbour)
            if frontier:
                _augment(start, frontier[0], parents, excess, residual)
            else:
                for node in parents:
                    source_side[node] = True
    return source_side


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    excess: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(
        excess[start], -excess[end], *(residual[tail][head] for tail, head in path)
    )
    excess[start] -= flow
    excess[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
