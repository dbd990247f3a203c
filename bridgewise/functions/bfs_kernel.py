"""Level-synchronous BFS and equal-split credit for a block of roots, in NumPy.

The graph is held as CSR arrays over dense vertex indices.  A block of ``b``
roots is traversed together: each level expands the whole frontier of all roots
with array operations, so per-root Python work is constant per level.

Credit rule, for root ``r``: with ``P(v)`` the neighbours of ``v`` one level
nearer ``r``, ``w(v) = 1 + sum of credit(v, c)`` over children ``c``, and
``credit(p, v) = w(v) / |P(v)|`` for every parent ``p``.  Credit is split
equally among parents - not by shortest-path counts as in Brandes' algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class CSR:
    ids: np.ndarray      # sorted vertex ids; index -> id
    indptr: np.ndarray   # n + 1 offsets into indices / eid
    indices: np.ndarray  # neighbour index of each directed entry
    eid: np.ndarray      # undirected edge index of each directed entry
    eu: np.ndarray       # edge index -> smaller endpoint index
    ev: np.ndarray       # edge index -> larger endpoint index

    @property
    def n(self) -> int:
        return int(self.ids.size)

    @property
    def m(self) -> int:
        return int(self.eu.size)


def build_csr(src: np.ndarray, dst: np.ndarray) -> CSR:
    """CSR adjacency of an undirected simple graph given as ``src < dst`` arrays."""
    src = np.asarray(src, dtype=np.int64)
    dst = np.asarray(dst, dtype=np.int64)
    ids = np.unique(np.concatenate([src, dst]))
    u = np.searchsorted(ids, src)
    v = np.searchsorted(ids, dst)
    m = u.size
    a = np.concatenate([u, v])
    b = np.concatenate([v, u])
    e = np.concatenate([np.arange(m), np.arange(m)])
    order = np.argsort(a, kind="stable")
    indptr = np.zeros(ids.size + 1, dtype=np.int64)
    indptr[1:] = np.cumsum(np.bincount(a, minlength=ids.size))
    return CSR(ids, indptr, b[order], e[order], u, v)


@dataclass
class Level:
    """DAG edges into one BFS level for a block: row = root slot in the block."""

    row: np.ndarray
    parent: np.ndarray
    child: np.ndarray
    pos: np.ndarray      # directed CSR entry parent -> child
    depth: int


class Workspace:
    """Dense per-(root slot, vertex) arrays reused across blocks of one task.

    Only the entries a block touches are read, written and reset, so the cost
    of a block is proportional to the states it reaches, not to
    ``roots x vertices``.
    """

    def __init__(self, slots: int, n: int):
        self.n = n
        self.base = np.arange(slots) * n  # the key of a slot's vertex v is base + v
        self.level = np.full(slots * n, -1, dtype=np.int32)
        self.npar = np.zeros(slots * n, dtype=np.int64)
        self.w = np.ones(slots * n)

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot and the vertex of each key."""
        return np.divmod(keys, self.n)

    def reset(self, keys: np.ndarray) -> None:
        self.level[keys] = -1
        self.npar[keys] = 0
        self.w[keys] = 1


class PartWorkspace(Workspace):
    """Arrays for one block of roots that hold only the part of the graph around each root."""

    def __init__(self, roots: np.ndarray, start: np.ndarray, size: np.ndarray, weight: np.ndarray):
        own = size[roots]
        self.base = np.cumsum(own) - own - start[roots]
        self.slot = np.repeat(np.arange(roots.size), own)
        self.level = np.full(self.slot.size, -1, dtype=np.int32)
        self.npar = np.zeros(self.slot.size, dtype=np.int64)
        self.w = weight[np.arange(self.slot.size) - self.base[self.slot]]

    def split(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slot = self.slot[keys]
        return slot, keys - self.base[slot]


@dataclass
class BlockTraversal:
    roots: np.ndarray    # root vertex indices, one per row
    levels: list         # list[Level], depth 1 upward
    ws: Workspace
    touched: np.ndarray  # every state key set by this block

    @property
    def npar(self) -> np.ndarray:
        return self.ws.npar

    def weights_and_credits(self):
        """Yield ``(level, credit)`` from the deepest level up; credit per DAG edge."""
        base, w, npar = self.ws.base, self.ws.w, self.ws.npar
        for lev in reversed(self.levels):
            own = base[lev.row]
            key = own + lev.child
            credit = w[key] / npar[key]
            np.add.at(w, own + lev.parent, credit)
            yield lev, credit

    def release(self) -> None:
        self.ws.reset(self.touched)


def traverse_block(csr: CSR, roots: np.ndarray, ws: Workspace | None = None) -> BlockTraversal:
    """BFS from every root in ``roots`` at once, recording each level's DAG edges."""
    b = roots.size
    ws = ws or Workspace(b, csr.n)
    level, npar = ws.level, ws.npar
    rows = np.arange(b, dtype=np.int64)
    root_keys = ws.base[:b] + roots
    level[root_keys] = 0
    fr_row, fr_v = rows, roots.astype(np.int64)
    levels = []
    touched = [root_keys]
    depth = 0
    while fr_row.size:
        start = csr.indptr[fr_v]
        deg = csr.indptr[fr_v + 1] - start
        total = int(deg.sum())
        if total == 0:
            break
        rep_row = np.repeat(fr_row, deg)
        rep_par = np.repeat(fr_v, deg)
        pos = np.repeat(start - (np.cumsum(deg) - deg), deg) + np.arange(total)
        child = csr.indices[pos]
        key = ws.base[rep_row] + child
        fresh = level[key] == -1
        if not fresh.any():
            break
        rep_row, rep_par, child, pos, key = rep_row[fresh], rep_par[fresh], child[fresh], pos[fresh], key[fresh]
        depth += 1
        uniq, counts = np.unique(key, return_counts=True)
        level[uniq] = depth
        npar[uniq] = counts
        touched.append(uniq)
        levels.append(Level(rep_row, rep_par, child, pos, depth))
        fr_row, fr_v = ws.split(uniq)
    return BlockTraversal(roots.astype(np.int64), levels, ws, np.concatenate(touched))


def block_size_for(csr: CSR, state_cells: int = 4_000_000, edge_entries: int = 8_000_000, cap: int = 512) -> int:
    """Roots per block, so that both the workspace and the edges a block expands stay bounded.

    A root expands each edge at most twice; an entry takes about 50 bytes.
    """
    return int(max(1, min(cap, state_cells // max(csr.n, 1), edge_entries // max(2 * csr.m, 1))))


def separate_parts(csr: CSR) -> np.ndarray:
    """A number for each vertex, ascending, so that no edge joins vertices with different numbers.

    A part ends wherever no edge leads from the vertices up to there to later ones.
    """
    crossing = np.cumsum(np.bincount(np.minimum(csr.eu, csr.ev), minlength=csr.n) - np.bincount(np.maximum(csr.eu, csr.ev), minlength=csr.n))
    return np.cumsum(crossing == 0) - (crossing == 0)


def edge_scores(csr: CSR, roots: np.ndarray, weight: np.ndarray, times: np.ndarray,
                state_cells: int = 1_000_000, edge_entries: int = 2_000_000) -> np.ndarray:
    """Sum over ``roots`` of credit carried by each undirected edge (not halved).

    A vertex counts as ``weight`` vertices where credit starts, and as ``times`` roots.
    Roots cost as much as the separate part of the graph that they lie in, however large the
    rest is, if the vertices of a part are numbered in a row, and so are its edges.
    """
    acc = np.zeros(csr.m, dtype=np.float64)
    part = separate_parts(csr)
    start = np.searchsorted(part, part)
    size = np.searchsorted(part, part, "right") - start
    entries = 2 * np.bincount(part[csr.eu])[part]
    roots = np.sort(roots)
    # a block takes roots until its workspace or the edges it expands are full
    load = np.maximum(size / state_cells, entries / edge_entries)[roots]
    block = (np.cumsum(load) - load).astype(np.int64)
    for own in np.split(roots, np.flatnonzero(np.diff(block)) + 1) if roots.size else ():
        trav = traverse_block(csr, own, PartWorkspace(own, start, size, weight))
        eids, credits = [], []
        for lev, credit in trav.weights_and_credits():
            eids.append(csr.eid[lev.pos])
            credits.append(credit * times[own[lev.row]])
        if eids:
            eids = np.concatenate(eids)
            first, end = eids.min(), eids.max() + 1
            acc[first:end] += np.bincount(eids - first, weights=np.concatenate(credits))
    return acc


def root_distance_stats(csr: CSR, roots: np.ndarray):
    """Per root: vertices reached (root included), sum of hop distances, eccentricity."""
    reached, total, ecc = [], [], []
    bs = block_size_for(csr)
    ws = Workspace(min(bs, max(roots.size, 1)), csr.n)
    for i in range(0, roots.size, bs):
        block = roots[i:i + bs]
        trav = traverse_block(csr, block, ws)
        trav.release()
        r = np.ones(block.size, dtype=np.int64)
        t = np.zeros(block.size, dtype=np.int64)
        e = np.zeros(block.size, dtype=np.int64)
        for lev in trav.levels:
            cnt = np.bincount(np.unique(lev.row * csr.n + lev.child) // csr.n, minlength=block.size)
            r += cnt
            t += cnt * lev.depth
            e = np.where(cnt > 0, lev.depth, e)
        reached.append(r)
        total.append(t)
        ecc.append(e)
    if not reached:
        z = np.zeros(0, dtype=np.int64)
        return z, z, z
    return np.concatenate(reached), np.concatenate(total), np.concatenate(ecc)
