"""Pure Python reference implementations of the graph algorithms, for small inputs."""

from collections import defaultdict


def components(edges, nodes=()) -> list[set]:
    neighbours = defaultdict(set, {node: set() for node in nodes})
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    result, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
            component = component | frontier
        unvisited -= component
        result.append(component)
    return result


def shortest_routes(edges, origin) -> dict:
    """Return the minimum (cost, hops) to each reachable node using Bellman-Ford edge relaxation."""
    distances, changed = {origin: (0, 0)}, True
    while changed:
        changed = False
        for src, dst, cost in edges:
            if src in distances:
                candidate = (distances[src][0] + cost, distances[src][1] + 1)
                if dst not in distances or candidate < distances[dst]:
                    distances[dst], changed = candidate, True
    return distances
