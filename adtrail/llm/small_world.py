"""A hierarchical navigable small-world graph over one shard of vectors.

Vectors enter in batches, each a tenth of what is already there: a batch finds its
neighbours by searching the graph, and compares its own members directly. Searches
of many queries advance together, one step at a time, as matrix operations.
"""

from __future__ import annotations

import numpy as np

#: Neighbours of a node; the bottom layer has twice as many.
DEGREE = 12
FIRST = 64


def layer_sizes(n: int) -> list[int]:
    """Nodes in each layer from the bottom up. Each layer holds the first nodes of the one below: their order is arbitrary."""
    sizes = [n]
    while sizes[-1] > FIRST:
        sizes.append(max(FIRST // 2, sizes[-1] // DEGREE))
    return sizes


class SmallWorld:
    """vectors: unit rows. layers: neighbour lists from the bottom up, -1 where there is none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, seed: int = 0):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers or [self._built(c, 2 * DEGREE if k == 0 else DEGREE) for k, c in enumerate(layer_sizes(len(vectors)))]

    def _built(self, n: int, degree: int) -> np.ndarray:
        links = np.full((n, degree), -1, np.int32)
        done = min(n, FIRST)
        self._join(links, np.arange(done), np.tile(np.arange(done), (done, 1)))
        while done < n:
            new = np.arange(done, min(n, done + max(FIRST // 2, done // 10)))
            near, _ = self._search(links, self.vectors[new], np.tile(np.arange(0, done, max(1, done // 4))[:4], (len(new), 1)), 2 * degree)
            self._join(links, new, np.concatenate([near, np.tile(new, (len(new), 1))], axis=1))
            done = new[-1] + 1
        return links

    def _join(self, links: np.ndarray, new: np.ndarray, candidates: np.ndarray) -> None:
        """Link new nodes to their best candidates, and those back to them."""
        candidates = np.where(candidates == new[:, None], -1, candidates)
        links[new] = self._spread(new, candidates, links.shape[1])
        source, target = np.repeat(new, links.shape[1]), links[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, start, count = np.unique(target, return_index=True, return_counts=True)
        back = np.full((len(nodes), count.max(initial=1)), -1)
        back[np.repeat(np.arange(len(nodes)), count), np.arange(len(target)) - np.repeat(start, count)] = source
        known = links[nodes]
        back[(back[:, :, None] == known[:, None, :]).any(2)] = -1
        links[nodes] = self._spread(nodes, np.concatenate([known, back], axis=1), links.shape[1])

    def _spread(self, nodes: np.ndarray, candidates: np.ndarray, degree: int) -> np.ndarray:
        """The nearest candidates, first those nearer to the node than to any one chosen before."""
        score = np.einsum("nd,ncd->nc", self.vectors[nodes], self.vectors[candidates])
        score[candidates < 0] = -9
        best = np.argsort(-score, axis=1)[:, :3 * degree]
        score, candidates = np.take_along_axis(score, best, 1), np.take_along_axis(candidates, best, 1)
        among = np.einsum("ncd,nkd->nck", self.vectors[candidates], self.vectors[candidates])
        chosen = np.zeros(candidates.shape, bool)
        for c in range(candidates.shape[1]):
            covered = (chosen[:, :c] & (among[:, c, :c] > score[:, c, None])).any(1)
            chosen[:, c] = ~covered & (candidates[:, c] >= 0) & (chosen.sum(1) < degree)
        first = np.argsort(~chosen, axis=1, kind="stable")[:, :degree]  # then the nearest of the others
        out = np.take_along_axis(candidates, first, 1)
        return np.pad(out, ((0, 0), (0, degree - out.shape[1])), constant_values=-1)

    def _search(self, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(node, similarity) of the `beam` best nodes reached from each query's entry nodes."""
        beam = max(beam, entry.shape[1])
        q = np.arange(len(queries))[:, None]
        ids = np.full((len(queries), beam), -1)
        ids[:, :entry.shape[1]] = entry
        score = np.full(ids.shape, -9, np.float32)
        score[:, :entry.shape[1]] = np.einsum("qd,qed->qe", queries, self.vectors[entry])
        seen = np.zeros((len(queries), len(links) + 1), bool)
        seen[:, -1] = True  # where -1 points
        seen[q, entry] = True
        opened = ids < 0
        while True:
            best = np.where(opened, -9, score).argmax(1)
            rows = np.flatnonzero(~opened[q[:, 0], best])
            if not len(rows):
                return ids, score
            opened[rows, best[rows]] = True
            near = links[ids[rows, best[rows]]]
            fresh = ~seen[rows[:, None], near]
            seen[rows[:, None], near] = True
            found = np.where(fresh, np.einsum("qd,qed->qe", queries[rows], self.vectors[near]), -9)
            all_scores = np.concatenate([score[rows], found], axis=1)
            keep = np.argpartition(-all_scores, beam - 1, axis=1)[:, :beam]
            score[rows] = np.take_along_axis(all_scores, keep, 1)
            ids[rows] = np.take_along_axis(np.concatenate([ids[rows], np.where(fresh, near, -1)], axis=1), keep, 1)
            opened[rows] = np.take_along_axis(np.concatenate([opened[rows], ~fresh], axis=1), keep, 1)

    def nearest(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(node, similarity) of about the `beam` nearest nodes of each query, in no order."""
        queries = queries.astype(np.float32)
        entry = np.zeros((len(queries), 1), np.int64)
        for links in self.layers[:0:-1]:
            ids, score = self._search(links, queries, entry, 4)
            entry = np.where(ids < 0, ids[:, :1], ids)
            entry = np.take_along_axis(ids, score.argmax(1)[:, None], 1)
        return self._search(self.layers[0], queries, entry, beam)
