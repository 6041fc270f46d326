"""Brute-force reference implementations of graph metrics, used to verify the Spark jobs."""

import numpy as np


class BruteForceGraph:
    """Computes all-pairs distances and shortest-path counts from powers of the adjacency matrix."""

    def __init__(self, pairs):
        pairs = {(str(sender), str(receiver)) for sender, receiver in pairs}
        self.nodes = sorted({node for pair in pairs for node in pair})
        node_index = {address: position for position, address in enumerate(self.nodes)}
        num_nodes = len(self.nodes)
        self.adjacency = np.zeros((num_nodes, num_nodes))
        for sender, receiver in pairs:
            self.adjacency[node_index[sender], node_index[receiver]] = 1
        self.paths = frontier = np.eye(num_nodes)
        self.hops = np.where(self.paths > 0, 0, np.inf)
        depth = 0
        while frontier.any():
            frontier = (frontier @ self.adjacency) * (self.paths == 0)
            depth = depth + 1
            self.paths = self.paths + frontier
            self.hops[frontier > 0] = depth
        self.reaches = np.isfinite(self.hops)
        self.together = self.reaches & self.reaches.T

    def distances(self, sources):
        return [
            (
                source,
                self.nodes[target],
                int(self.hops[self.nodes.index(source), target]),
            )
            for source in sources
            for target in np.flatnonzero(self.reaches[self.nodes.index(source)])
        ]

    def components(self):
        memberships = zip(self.nodes, self.together)
        return [
            (address, self.nodes[mask.argmax()], int(mask.sum()))
            for address, mask in memberships
        ]

    def core_path_length(self):
        representative = self.together.sum(axis=1).argmax()
        largest_scc = self.together[representative]
        size = int(largest_scc.sum())
        total_distance = int(self.hops[np.ix_(largest_scc, largest_scc)].sum())
        return (
            self.nodes[representative],
            size,
            total_distance,
            total_distance / max(1, size * (size - 1)),
        )

    def closeness(self):
        rows = []
        for address, column in zip(self.nodes, self.hops.T):
            num_sources = int(np.isfinite(column).sum()) - 1
            total_distance = int(column[column < np.inf].sum())
            score = (
                num_sources / total_distance * num_sources / (len(self.nodes) - 1)
                if num_sources
                else 0.0
            )
            rows.append((address, num_sources, total_distance, score))
        return rows

    def betweenness(self):
        rows, num_nodes = [], len(self.nodes)
        for node, address in enumerate(self.nodes):
            other_nodes = np.arange(num_nodes) != node
            source_mask = self.reaches[:, node] & other_nodes
            target_mask = self.reaches[node] & other_nodes
            pair_index = np.ix_(source_mask, target_mask)
            on_shortest_path = (
                self.hops[source_mask, node][:, None] + self.hops[node, target_mask]
                == self.hops[pair_index]
            )
            sources, targets = np.nonzero(on_shortest_path)
            sources = np.flatnonzero(source_mask)[sources]
            targets = np.flatnonzero(target_mask)[targets]
            path_fractions = (
                self.paths[sources, node]
                * self.paths[node, targets]
                / self.paths[sources, targets]
            )
            rows.append(
                (
                    address,
                    float(path_fractions.sum())
                    / max(1, (num_nodes - 1) * (num_nodes - 2)),
                )
            )
        return rows
