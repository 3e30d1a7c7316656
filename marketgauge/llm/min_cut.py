"""Minimum-cost binary labelling of a sparse graph using max-flow/min-cut."""

from collections import deque
from collections.abc import Iterable, Sequence


def min_cut_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the source side of the minimum cut, choosing the smallest side on ties.

    A positive terminal capacity connects the source to its node, and a negative one connects the
    node to the sink. Each entry in ``edges`` holds two nodes and the cost of cutting their edge.

    Each node pushes its excess along shortest augmenting paths. If excess remains and no deficit
    is reachable, all reachable nodes are permanently cut off from the sink, so later searches skip
    them.
    """
    excess = list(terminal_capacities)
    source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, cost in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + cost

    for start in range(len(excess)):
        while excess[start] > 0 and not source_side[start]:
            predecessors, end = _find_augmenting_path(
                start, excess, residual, source_side
            )
            if end is None:
                for node in predecessors:
                    source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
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
    return source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a BFS and return the predecessor map and the nearest node with a deficit, if any."""
    predecessors = {start: start}
    queue = deque([start])
    while queue:
        tail = queue.popleft()
        for head, capacity in residual[tail].items():
            if capacity and head not in predecessors and not source_side[head]:
                predecessors[head] = tail
                if excess[head] < 0:
                    return predecessors, head
                queue.append(head)
    return predecessors, None
