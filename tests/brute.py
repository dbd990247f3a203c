"""Plain-Python evaluations of the graph rules, for checking the Spark jobs on small tables."""

from collections import deque
from fractions import Fraction

from graphs import brute_betweenness


def pairs_sharing(items_by_user, min_shared):
    """``{(u, v): n_shared}`` for users ``u < v`` sharing at least ``min_shared`` items."""
    users = sorted(items_by_user)
    out = {}
    for i, u in enumerate(users):
        for v in users[i + 1:]:
            n = len(items_by_user[u] & items_by_user[v])
            if n >= min_shared:
                out[(u, v)] = n
    return out


def components(vertices, edges):
    """``{vertex: smallest id of its component}``."""
    adj = {v: [] for v in vertices}
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    label = {}
    for v in sorted(vertices):
        if v in label:
            continue
        label[v] = v
        todo = deque([v])
        while todo:
            x = todo.popleft()
            for y in adj[x]:
                if y not in label:
                    label[y] = v
                    todo.append(y)
    return label


def distances(vertices, edges, root):
    adj = {v: [] for v in vertices}
    for a, b in edges:
        adj[a].append(b)
        adj[b].append(a)
    dist = {root: 0}
    todo = deque([root])
    while todo:
        x = todo.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                todo.append(y)
    return dist


def ranked_order(scores):
    """Edges by ``round(score + 1e-9, 6)`` descending, then ``src``, then ``dst``."""
    return sorted(scores, key=lambda e: (-round(float(scores[e]) + 1e-9, 6), e[0], e[1]))


def q_num(vertices, edges, order, k):
    """``(q_num, n_components)`` of the graph without its top ``k`` edges, from the pair sum."""
    m = len(edges)
    kept = order[min(k, m):]
    label = components(vertices, kept)
    deg = {v: 0 for v in vertices}
    for a, b in kept:
        deg[a] += 1
        deg[b] += 1
    original = set(edges)
    members = {}
    for v, c in label.items():
        members.setdefault(c, []).append(v)
    total = Fraction(0)
    for group in members.values():
        group.sort()
        for i, a in enumerate(group):
            for b in group[i + 1:]:
                total += (1 if (a, b) in original else 0) - Fraction(deg[a] * deg[b], 2 * m)
    value = total * 8 * m * m / (2 * m)
    assert value.denominator == 1
    return int(value), len(members)


def search(vertices, edges, order, step=10):
    """The step-halving cut search; returns the chosen cut."""
    m = len(edges)
    memo = {}

    def at(k):
        k = min(k, m)
        if k not in memo:
            memo[k] = q_num(vertices, edges, order, k)
        return memo[k]

    a, s = 0, step
    while True:
        while a < m and at(a + s)[0] >= at(a)[0]:
            a += s
        if at(a + s)[1] - at(a)[1] <= 1 or s <= 1:
            return a
        s //= 2


def analyse(edges):
    """Scores, order, chosen cut and community labels of a graph given by its edges."""
    vertices = sorted({v for e in edges for v in e})
    scores = brute_betweenness(edges)
    order = ranked_order(scores)
    cut = search(vertices, edges, order)
    labels = components(vertices, order[cut:])
    return {"vertices": vertices, "scores": scores, "order": order, "cut": cut, "labels": labels}
