"""Single-machine reference implementations for testing the distributed graph algorithms."""

from collections import Counter, defaultdict

Graph = dict[str, Counter]


def build_adjacency(edges) -> Graph:
    """Build an undirected adjacency map weighted by call count."""
    graph = defaultdict(Counter)
    for src, dst, _, call_count in edges:
        if src != dst and call_count >= 1:
            graph[src][dst] += call_count
            graph[dst][src] += call_count
    return dict(graph)


def shortest_distances(graph: Graph, source: str) -> dict[str, int]:
    distances, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in graph[node]:
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def connected_components(graph: Graph) -> list[set[str]]:
    unvisited, components = set(graph), []
    while unvisited:
        components.append(set(shortest_distances(graph, next(iter(unvisited)))))
        unvisited -= components[-1]
    return components


def nearest_listed(graph: Graph, listed: set[str]) -> dict[str, tuple]:
    candidates = defaultdict(list)
    for source in listed & graph.keys():
        for node, hops in shortest_distances(graph, source).items():
            candidates[node].append((hops, source))
    return {node: min(candidates[node], default=(None, None)) for node in graph}


def core_numbers(graph: Graph) -> dict[str, int]:
    remaining, cores, k = set(graph), {}, 0
    while remaining:
        low_degree = {
            node for node in remaining if len(graph[node].keys() & remaining) <= k
        }
        cores.update(dict.fromkeys(low_degree, k))
        remaining -= low_degree
        k += not low_degree
    return cores


def modularity(graph: Graph, labels: dict[str, str]) -> float:
    volumes, intra_weight = Counter(), 0
    for src, neighbours in graph.items():
        volumes[labels[src]] += neighbours.total()
        intra_weight += sum(
            calls for dst, calls in neighbours.items() if labels[dst] == labels[src]
        )
    total_weight = volumes.total()
    return intra_weight / total_weight - sum(
        (vol / total_weight) ** 2 for vol in volumes.values()
    )


def auc(scored: list[tuple[float, bool]]) -> float:
    """Return the probability that a random positive outscores a random negative (ties count 0.5)."""
    positives = [score for score, label in scored if label]
    negatives = [score for score, label in scored if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / (len(positives) * len(negatives))
