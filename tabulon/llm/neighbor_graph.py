"""A hierarchical navigable small-world graph over unit vectors, in numpy.

Each layer links a vector to a few near and diverse neighbours; upper layers hold fewer
vectors and lead a search to the right region. Vectors are added in batches, and
searches run for many queries at once, so the work is done by array operations.
"""

from __future__ import annotations

import numpy as np

NEIGHBORS = 16
BUILD_BEAM = 48

_FIRST = 256
_BATCH = 512
_GATHERED = 1 << 23


class NeighborGraph:
    """Layers from the lowest, which holds all vectors, to the highest."""

    def __init__(self, vectors: np.ndarray, layers: np.ndarray | None = None):
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(np.float32)
        self._none = len(vectors)
        members = [np.random.default_rng(0).permutation(len(vectors))]
        while len(members[-1]) > _FIRST:
            members.append(members[-1][:len(members[-1]) // NEIGHBORS])
        self._top = members[-1]
        self.layers: list[np.ndarray] = []
        if layers is not None:
            self.layers = list(layers.reshape(-1, len(self.vectors), NEIGHBORS))
            return
        for nodes in reversed(members):
            self.layers.insert(0, self._build_layer(nodes))

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors found per query, nearest first, and their cosines."""
        queries = queries.astype(np.float32)
        entries = self._entries(queries, self.layers[1:])
        # A vector that no other links to cannot be reached by walking, so every search starts from it too.
        alone = np.setdiff1d(np.arange(self._none), self.layers[0])
        entries = np.hstack([entries, np.broadcast_to(alone, (len(queries), len(alone)))])
        return self._search_layer(self.layers[0], queries, entries, beam)

    def _entries(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        """Follow the upper layers down to good starting points."""
        cosines = queries @ self.vectors[self._top].T
        entries = self._top[np.argsort(-cosines, axis=1)[:, :4]]
        for layer in reversed(layers):
            entries = self._search_layer(layer, queries, entries, 8)[0][:, :4]
        return entries

    def _build_layer(self, nodes: np.ndarray) -> np.ndarray:
        links = np.full((self._none + 1, NEIGHBORS), self._none, np.int32)
        done = 0
        while done < len(nodes):
            new = nodes[done:done + (min(_BATCH, done) if done else _FIRST)]
            own = self.vectors[new]
            among = own @ own.T
            np.fill_diagonal(among, -np.inf)
            near = np.argsort(-among, axis=1)[:, :min(NEIGHBORS, len(new))]
            found, cosines = new[near], np.take_along_axis(among, near, 1)
            if done:
                entries = self._entries(own, self.layers)
                entries = np.where(links[entries, 0] < self._none, entries, nodes[0])
                old, old_cosines = self._search_layer(links, own, entries, BUILD_BEAM)
                found, cosines = np.hstack([found, old]), np.hstack([cosines, old_cosines])
            links[new] = self._diverse(found, cosines)
            self._link_back(links, new)
            done += len(new)
        return links

    def _diverse(self, found: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        """Neighbours that are nearer to the vector than to each other; the nearest others fill up."""
        out = np.full((len(found), NEIGHBORS), self._none, np.int32)
        for at in range(0, len(found), 128):
            ids, near = found[at:at + 128], cosines[at:at + 128]
            order = np.argsort(-near, axis=1, kind="stable")
            ids, near = np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
            vectors = self.vectors[ids]
            between = vectors @ vectors.transpose(0, 2, 1)
            real = np.isfinite(near) & (ids < self._none)
            chosen = np.zeros(ids.shape, bool)
            for i in range(ids.shape[1]):
                hidden = (chosen & (between[:, i] > near[:, i, None])).any(1)
                chosen[:, i] = real[:, i] & ~hidden & (chosen.sum(1) < NEIGHBORS)
            first = np.argsort(np.where(chosen, 0, np.where(real, 1, 2)), axis=1, kind="stable")[:, :NEIGHBORS]
            picked = np.where(np.take_along_axis(real, first, 1), np.take_along_axis(ids, first, 1), self._none)
            out[at:at + 128, :picked.shape[1]] = picked
        return out

    def _link_back(self, links: np.ndarray, new: np.ndarray) -> None:
        """Offer the new vectors to their neighbours, as many at a time as a neighbour may keep."""
        source, target = np.repeat(new, NEIGHBORS), links[new].ravel()
        source, target = source[target < self._none], target[target < self._none]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        rank = np.arange(len(target)) - np.searchsorted(target, target)
        for turn in range(int(rank.max(initial=-1)) // NEIGHBORS + 1):
            mine = rank // NEIGHBORS == turn
            nodes, row = np.unique(target[mine], return_inverse=True)
            offered = np.full((len(nodes), NEIGHBORS), self._none, np.int64)
            offered[row, rank[mine] % NEIGHBORS] = source[mine]
            known = (offered[:, :, None] == links[nodes][:, None]).any(2)
            both = np.hstack([links[nodes], np.where(known, self._none, offered)])
            cosines = np.einsum("nkd,nd->nk", self.vectors[both], self.vectors[nodes])
            links[nodes] = self._diverse(both, np.where(both < self._none, cosines, -np.inf))

    def _search_layer(self, links, queries, entries, beam) -> tuple[np.ndarray, np.ndarray]:
        step = max(2, beam // 16)
        size = max(1, min(512, _GATHERED // (step * NEIGHBORS * queries.shape[1])))
        parts = [self._search_part(links, queries[at:at + size], entries[at:at + size], beam, step)
                 for at in range(0, len(queries), size)]
        return np.vstack([p[0] for p in parts]), np.vstack([p[1] for p in parts])

    def _search_part(self, links, queries, entries, beam, step) -> tuple[np.ndarray, np.ndarray]:
        """Beam search: expand the best ``step`` open vectors of every query until none is left."""
        none, count = self._none, len(queries)
        ids = np.full((count, beam), none, np.int64)
        near = np.full((count, beam), -np.inf, np.float32)
        open_ = np.zeros((count, beam), bool)
        seen = np.zeros((count, none + 1), bool)
        seen[:, none] = True
        active, offered = np.arange(count), entries
        while len(active):
            offered = np.sort(offered, axis=1)
            fresh = ~seen[active[:, None], offered]
            fresh[:, 1:] &= offered[:, 1:] != offered[:, :-1]
            seen[active[:, None], offered] = True
            cosines = np.einsum("qmd,qd->qm", self.vectors[offered], queries[active])
            all_ids = np.hstack([ids[active], np.where(fresh, offered, none)])
            all_near = np.hstack([near[active], np.where(fresh, cosines, -np.inf)])
            all_open = np.hstack([open_[active], fresh])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[active], near[active] = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_near, best, 1)
            open_[active] = np.take_along_axis(all_open, best, 1)
            active = active[open_[active].any(1)]
            waiting = np.where(open_[active], near[active], -np.inf)
            chosen = np.argpartition(-waiting, min(step, beam) - 1, axis=1)[:, :step]
            expanded = np.take_along_axis(open_[active], chosen, 1)
            nodes = np.where(expanded, np.take_along_axis(ids[active], chosen, 1), none)
            open_[active[:, None], chosen] = False
            offered = links[nodes].reshape(len(active), nodes.shape[1] * links.shape[1])
        order = np.argsort(-near, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1)
