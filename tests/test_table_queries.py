"""Whole jobs over small built tables, checked against plain-Python evaluations.

These cover the queries that no SQL statement states: scores, ranks, the cut
search, community reports, text output, monthly graphs, the declared link
network and the incremental edge tables.
"""

import tempfile
from collections import defaultdict

import pytest

import brute
from bridgewise.plans import corating, monthly
from graphs import brute_betweenness
from tables import ALL_EDGES, MONTHS, write_tables


@pytest.fixture(scope="module")
def built():
    folder = tempfile.mkdtemp(prefix="bridgewise-tables-")
    ratings, lines, files = write_tables(folder)
    return {"dir": folder, "ratings": ratings, "lines": lines, "files": files,
            "graph": brute.analyse(ALL_EDGES)}


def _items(ratings, month=None):
    out = defaultdict(set)
    for _rid, user, video, _r, _d, rated_at, _i in ratings:
        if video is not None and (month is None or (rated_at.year, rated_at.month) == (month.year, month.month)):
            out[user].add(video)
    return out


def close(a, b):
    return abs(float(a) - float(b)) < 1e-9


def test_graph_is_as_built(spark, built):
    want = brute.pairs_sharing(_items(built["ratings"]), 7)
    assert set(want) == set(ALL_EDGES)
    got = {(r.src, r.dst): r.n_shared for r in corating.cooccurrence_edges(spark, built["dir"]).collect()}
    assert got == want


def test_scores_and_ranks(spark, built):
    g = built["graph"]
    rows = corating.rank_edges(spark, built["dir"]).collect()
    assert {(r.src, r.dst) for r in rows} == set(g["scores"])
    assert all(close(r.betweenness, g["scores"][(r.src, r.dst)]) for r in rows)
    assert [(r.src, r.dst) for r in sorted(rows, key=lambda r: r.rank)] == g["order"]


def test_search_labels_and_report(spark, built):
    g = built["graph"]
    rows = corating.detect_communities(spark, built["dir"]).collect()
    assert {r.cut for r in rows} == {g["cut"]}
    assert {r.id: r.community for r in rows} == g["labels"]

    report = corating.cut_report(spark, built["dir"]).collect()[0]
    m = len(ALL_EDGES)
    curve = [brute.q_num(g["vertices"], ALL_EDGES, g["order"], k)[0] for k in range(m + 1)]
    best = max(range(m + 1), key=lambda k: (curve[k], -k))
    sizes = defaultdict(int)
    for c in g["labels"].values():
        sizes[c] += 1
    assert (report.m, report.n_vertices, report.cut) == (m, len(g["vertices"]), g["cut"])
    assert int(report.q_num) == curve[g["cut"]]
    assert (report.n_communities, report.largest) == (len(sizes), max(sizes.values()))
    assert (report.best_cut, int(report.best_q_num)) == (best, curve[best])

    cut_edges = corating.community_cut_edges(spark, built["dir"]).collect()
    removed = g["order"][:g["cut"]]
    assert sorted((r.src, r.dst) for r in cut_edges) == sorted(removed)
    for r in cut_edges:
        assert (r.src_community, r.dst_community) == (g["labels"][r.src], g["labels"][r.dst])
        assert r.between == (r.src_community != r.dst_community)
        assert r.rank == removed.index((r.src, r.dst)) + 1


def test_paths_load_and_ego(spark, built):
    g = built["graph"]
    labels = brute.components(g["vertices"], ALL_EDGES)
    stats = {r.component: r for r in corating.component_path_stats(spark, built["dir"]).collect()}
    for comp in set(labels.values()):
        ids = [v for v in g["vertices"] if labels[v] == comp]
        dist = [d for v in ids for u, d in brute.distances(g["vertices"], ALL_EDGES, v).items() if u > v]
        r = stats[comp]
        assert (r.n_vertices, r.n_pairs, r.total_hops, r.diameter) == (
            len(ids), len(ids) * (len(ids) - 1) // 2, sum(dist), max(dist))
        assert r.n_edges == sum(1 for a, _b in ALL_EDGES if labels[a] == comp)
        assert r.total_hops == round(sum(float(s) for e, s in g["scores"].items() if labels[e[0]] == comp))

    load = {r.id: r for r in corating.vertex_bridge_load(spark, built["dir"]).collect()}
    for v in g["vertices"]:
        incident = [s for e, s in g["scores"].items() if v in e]
        assert load[v].degree == len(incident)
        assert close(load[v].load, sum(incident)) and close(load[v].max_edge, max(incident))

    degree = {v: sum(1 for e in ALL_EDGES if v in e) for v in g["vertices"]}
    centre = min(g["vertices"], key=lambda v: (-degree[v], v))
    near = {u: d for u, d in brute.distances(g["vertices"], ALL_EDGES, centre).items() if d <= 2}
    ego = {r.id: (r.level, r.degree) for r in corating.ego_network(spark, built["dir"]).collect()}
    assert ego == {u: (d, degree[u]) for u, d in near.items()}


def _score_line(line):
    """``(src, dst, score)`` of a ``(src,dst,score)`` line whose score is a shortest round-trip text."""
    assert line.startswith("(") and line.endswith(")") and " " not in line
    src, dst, text = line[1:-1].split(",")
    assert text == repr(float(text))  # shortest text of the double (scores here stay below 1e7)
    return int(src), int(dst), float(text)


def test_text_outputs_round_trip(spark, built):
    g = built["graph"]
    out = tempfile.mkdtemp(prefix="bridgewise-text-")
    for _ in range(2):  # writing again replaces the output
        rows = corating.write_betweenness(spark, built["dir"], f"{out}/scores").collect()
        lines = [r.line for r in sorted(rows, key=lambda r: r.line_no)]
        parsed = [_score_line(line) for line in lines]
        assert [(a, b) for a, b, _s in parsed] == sorted(g["scores"])
        assert all(close(s, g["scores"][(a, b)]) for a, b, s in parsed)
    with open_parts(f"{out}/scores") as text:
        assert text == "".join(line + "\n" for line in lines)

    members = defaultdict(list)
    for v, c in g["labels"].items():
        members[c].append(v)
    want = ["[" + ",".join(map(str, sorted(ids))) + "]" for _c, ids in sorted(members.items())]
    rows = corating.write_communities(spark, built["dir"], f"{out}/communities").collect()
    assert [r.line for r in sorted(rows, key=lambda r: r.line_no)] == want


class open_parts:
    """The text of a written folder, part files in name order."""

    def __init__(self, path):
        import glob

        self.text = "".join(open(p).read() for p in sorted(glob.glob(f"{path}/part-*")))

    def __enter__(self):
        return self.text

    def __exit__(self, *exc):
        return False


def test_monthly_graphs(spark, built):
    top = {r.month: r for r in monthly.monthly_top_bridge(spark, built["dir"]).collect()}
    comms = defaultdict(dict)
    cuts = defaultdict(set)
    for r in monthly.monthly_communities(spark, built["dir"]).collect():
        comms[r.month][r.id] = r.community
        cuts[r.month].add(r.cut)
    assert set(top) == {m.date() for m in MONTHS} == set(comms)
    for month, edges in MONTHS.items():
        assert set(brute.pairs_sharing(_items(built["ratings"], month), 7)) == set(edges)
        want = brute.analyse(edges)
        r = top[month.date()]
        assert ((r.src, r.dst), r.n_edges) == (want["order"][0], len(edges))
        assert close(r.betweenness, want["scores"][want["order"][0]])
        assert comms[month.date()] == want["labels"] and cuts[month.date()] == {want["cut"]}


def _ordered_events(ratings):
    seen, out = set(), []
    for row in sorted(ratings, key=lambda r: (r[6], r[0])):
        if row[0] not in seen and row[2] is not None:
            seen.add(row[0])
            out.append(row)
    return out


def _records_in_file_order(built):
    order = sorted(built["files"], key=lambda f: (f[3], f[0]))
    valid = [(fid, user, item) for fid, _n, user, item in _parsed(built)]
    return [f[0] for f in order], valid


def _parsed(built):
    out = []
    headers = {fid: value for fid, n, value in built["lines"] if n == 1}
    for fid, n, value in built["lines"]:
        if value == headers[fid]:
            continue
        fields = value.split(",")
        if len(fields) < 2:
            continue
        ids = [f.strip().rstrip("\r").strip() for f in fields[:2]]
        if all(x.lstrip("-").isdigit() for x in ids):
            out.append((fid, n, int(ids[0]), int(ids[1])))
    return out
