"""Single-machine reference implementations used to verify the distributed graph algorithms."""

from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Mapping

import numpy as np


class ReferenceGraph:
    def __init__(self, rows: Iterable[tuple]):
        self.edges = {
            (row[0], row[1])
            for row in rows
            if row[0] is not None and row[1] is not None
        }
        self.nodes = sorted({node for edge in self.edges for node in edge})
        self.targets = defaultdict(set)
        self.referrers = defaultdict(set)
        for src, dst in self.edges:
            self.targets[src].add(dst)
            self.referrers[dst].add(src)
        self.neighbours = {
            node: (self.targets[node] | self.referrers[node]) - {node}
            for node in self.nodes
        }

    @staticmethod
    def distances(
        start: str, adjacency: Mapping[str, set], limit: float = float("inf")
    ) -> dict[str, int]:
        depths, queue = {start: 0}, deque([start])
        while queue and depths[queue[0]] < limit:
            node = queue.popleft()
            for neighbour in adjacency[node]:
                if neighbour not in depths:
                    depths[neighbour] = depths[node] + 1
                    queue.append(neighbour)
        return depths

    def _groups(self, get_component) -> list[set]:
        components, visited = [], set()
        for node in self.nodes:
            if node not in visited:
                components.append(get_component(node))
                visited |= components[-1]
        return components

    def weak_components(self) -> list[tuple]:
        components = self._groups(
            lambda node: set(self.distances(node, self.neighbours))
        )
        return [
            (node, min_id, len(members))
            for members in components
            for min_id in [min(members)]
            for node in members
        ]

    def strong_components(self) -> list[tuple]:
        rows = []
        for scc in self._groups(
            lambda n: self.distances(n, self.targets).keys()
            & self.distances(n, self.referrers)
        ):
            successors = {target for node in scc for target in self.targets[node]}
            scc_fields = (min(scc), len(scc), bool(successors) and successors <= scc)
            rows += [(node, *scc_fields) for node in scc]
        return rows

    def entry_distances(self, entry_nodes: Iterable[str]) -> list[tuple]:
        nearest = {}
        for entry in set(entry_nodes) & set(self.nodes):
            for node, distance in self.distances(entry, self.targets).items():
                nearest[node] = min(
                    nearest.get(node, (distance, entry)), (distance, entry)
                )
        return [(node, *nearest.get(node, (None, None))) for node in self.nodes]

    def core_numbers(self) -> list[tuple]:
        remaining, rows, k = (
            {node: set(neighbours) for node, neighbours in self.neighbours.items()},
            [],
            0,
        )
        while remaining:
            to_remove = [
                node for node, neighbours in remaining.items() if len(neighbours) <= k
            ]
            for node in to_remove:
                for neighbour in remaining.pop(node):
                    remaining[neighbour].discard(node)
                rows.append((node, len(self.neighbours[node]), k))
            k += not to_remove
        return rows

    def modularity(self, community: Mapping[str, str]) -> float:
        volumes, internal_degree = Counter(), 0
        for node, neighbours in self.neighbours.items():
            volumes[community[node]] += len(neighbours)
            internal_degree += sum(
                community[neighbour] == community[node] for neighbour in neighbours
            )
        total_volume = volumes.total()
        return internal_degree / total_volume - sum(
            (volume / total_volume) ** 2 for volume in volumes.values()
        )

    def walk_endings(self) -> np.ndarray:
        """Return a matrix whose entry (i, j) is the probability that a random walk from node i ends at node j."""
        index = {node: i for i, node in enumerate(self.nodes)}
        transition = np.zeros((len(index), len(index)))
        for src, dst in self.edges:
            transition[index[src], index[dst]] = 0.85 / len(self.targets[src])
        return 0.15 * np.linalg.inv(np.eye(len(index)) - transition)

    def settled_ranks(self) -> dict[str, float]:
        return dict(zip(self.nodes, self.walk_endings().sum(axis=0)))


def ranks(edges: Iterable[tuple[str, str]], iterations: int = 10) -> dict[str, float]:
    """Compute link rank over all given edges, without filtering or deduplicating them."""
    edges = list(edges)
    out_degrees = Counter(src for src, _ in edges)
    current_ranks = dict.fromkeys(out_degrees, 1.0)
    for _ in range(iterations):
        contributions = defaultdict(float)
        for src, dst in edges:
            if src in current_ranks:
                contributions[dst] += current_ranks[src] / out_degrees[src]
        current_ranks = {
            node: 0.85 * total + 0.15 for node, total in contributions.items()
        }
    return current_ranks


def compute_auc(
    positive_scores: Iterable[float], negative_scores: Iterable[float]
) -> float:
    differences = np.subtract.outer(list(positive_scores), list(negative_scores))
    return float(np.mean(differences > 0) + np.mean(differences == 0) / 2)
