"""Small hand-made graphs with scores worked out by hand from the credit rule."""

from fractions import Fraction as Fr

GRAPHS = {
    "edge": [(1, 2)],
    "path": [(1, 2), (2, 3), (3, 4)],
    "triangle": [(1, 2), (1, 3), (2, 3)],
    "square": [(1, 2), (1, 3), (2, 4), (3, 4)],
    "star": [(1, 2), (1, 3), (1, 4)],
    "islands": [(1, 2), (1, 3), (2, 3), (9, 10)],
    "barbell": [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)],
    "uneven": [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (4, 6), (5, 6)],
}

SCORES = {
    "edge": {(1, 2): 1},
    "path": {(1, 2): 3, (2, 3): 4, (3, 4): 3},
    "triangle": {(1, 2): 1, (1, 3): 1, (2, 3): 1},
    "square": {(1, 2): 2, (1, 3): 2, (2, 4): 2, (3, 4): 2},
    "star": {(1, 2): 3, (1, 3): 3, (1, 4): 3},
    "islands": {(1, 2): 1, (1, 3): 1, (2, 3): 1, (9, 10): 1},
    "barbell": {(1, 2): 1, (1, 3): 4, (2, 3): 4, (3, 4): 9, (4, 5): 4, (4, 6): 4, (5, 6): 1},
    "uneven": {(1, 2): Fr(11, 4), (1, 3): 4, (2, 4): 4, (3, 4): Fr(7, 2), (3, 5): 4, (4, 6): 4, (5, 6): Fr(11, 4)},
}

# q_num over cuts k = 0..m, component counts, and the chosen cut / communities.
CURVES = {
    "edge": ([2, 0], [1, 2], 0, [[1, 2]]),
    "path": ([10, 20, 10, 0], [1, 2, 3, 4], 2, [[1], [2], [3, 4]]),
    "triangle": ([12, 26, 10, 0], [1, 1, 2, 3], 0, [[1, 2, 3]]),
    "square": ([16, 38, 22, 14, 0], [1, 1, 2, 3, 4], 2, [[1], [2, 3, 4]]),
    "star": ([12, 14, 10, 0], [1, 2, 3, 4], 1, [[1, 3, 4], [2]]),
    "islands": ([38, 52, 28, 14, 0], [2, 2, 3, 4, 5], 0, [[1, 2, 3], [9, 10]]),
    "barbell": ([34, 120, 134, 86, 100, 52, 26, 0], [1, 2, 2, 3, 3, 4, 5, 6], 5, [[1, 2], [3], [4], [5, 6]]),
    "uneven": ([34, 78, 90, 112, 78, 52, 26, 0], [1, 1, 2, 2, 3, 4, 5, 6], 5, [[1, 2], [3], [4], [5, 6]]),
}


def brute_betweenness(edges):
    """Plain-Python evaluation of the equal-split credit rule in exact fractions."""
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
        adj.setdefault(b, []).append(a)
    total = {}
    for root in adj:
        level = {root: 0}
        order = [root]
        parents = {root: []}
        for x in order:
            for y in adj[x]:
                if y not in level:
                    level[y] = level[x] + 1
                    parents[y] = []
                    order.append(y)
                if level[y] == level[x] + 1:
                    parents[y].append(x)
        w = {v: Fr(1) for v in order}
        for v in reversed(order):
            for p in parents[v]:
                c = w[v] / len(parents[v])
                w[p] += c
                key = (min(p, v), max(p, v))
                total[key] = total.get(key, Fr(0)) + c
    return {k: v / 2 for k, v in total.items()}
