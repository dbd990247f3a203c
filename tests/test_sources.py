"""Export-line parsing, quarantine reasons and the co-rating join on made-up rows."""

from bridgewise.operators import cooccurrence

# Made-up export lines for the test, with the dirt the parser must handle.
LINES = [
    (1, 1, "user,item,rating"),
    (1, 2, "10,20,3.5"),
    (1, 3, "user,item,rating"),
    (1, 4, ""),
    (1, 5, "7"),
    (1, 6, '"10",21,1.0'),
    (1, 7, " 11 , 22 ,2.0"),
    (1, 8, "12;23;1.0"),
    (1, 9, "13,24,"),
    (1, 10, "14,25,4.0,1700000000"),
    (1, 11, "99999999999999999999,1,1.0"),
    (1, 12, "\r"),
    (2, 1, "userId,movieId,rating\r"),
    (2, 2, "15,26,1.0\r"),
    (2, 3, "userId,movieId,rating\r"),
    (2, 4, "user,item,rating"),
]


def test_cooccurrence_matches_naive_join(spark):
    import random

    rnd = random.Random(5)
    rows = set()
    for user in range(1, 40):
        for _ in range(rnd.randint(0, 25)):
            rows.add((user, rnd.choice([1] * 10 + [2] * 5 + list(range(3, 30)))))
    rows |= {(u, 1) for u in range(1, 40)}  # one item everybody rated
    df = spark.createDataFrame(sorted(rows), "user_id bigint, item_id bigint")
    items = {}
    for u, i in rows:
        items.setdefault(u, set()).add(i)
    for t in (1, 2, 3, 7):
        want = sorted((a, b, len(items[a] & items[b])) for a in items for b in items
                      if a < b and len(items[a] & items[b]) >= t)
        got = sorted(tuple(r) for r in cooccurrence.cooccurrence_edges(df, t).collect())
        assert got == want
    hist = {r.n_shared: (r.n_pairs, r.pairs_at_least) for r in cooccurrence.overlap_histogram(df).collect()}
    counts = {}
    for a in items:
        for b in items:
            if a < b and items[a] & items[b]:
                n = len(items[a] & items[b])
                counts[n] = counts.get(n, 0) + 1
    assert {k: v[0] for k, v in hist.items()} == counts
