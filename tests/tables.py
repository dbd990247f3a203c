"""Small made-up rating tables whose co-rating graphs are known by construction.

Each edge of a chosen graph gets seven videos of its own, rated by both ends,
so viewers share at least seven videos exactly on those edges.  Around that
sit the odd rows the jobs must survive: a hot video rated by every viewer,
repeated ratings, redelivered events, null videos, near-miss viewers sharing
exactly six videos, accounts missing from the catalogue, and messy countries.
All names, ids and times are invented for the tests.
"""

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from graphs import GRAPHS

UTC = dt.timezone.utc
HOT_VIDEO = 1
BASE_ID = 5_000_000_000  # ids beyond 32 bits


def random_edges(seed, n=12, p=0.35):
    rnd = random.Random(seed)
    edges = [(a, b) for a in range(1, n + 1) for b in range(a + 1, n + 1) if rnd.random() < p]
    return edges


def _relabel(edges, offset, step):
    return [(BASE_ID + offset + a * step, BASE_ID + offset + b * step) for a, b in edges]


# one graph per calendar month of rating time
MONTHS = {
    dt.datetime(2024, 1, 1, tzinfo=UTC): _relabel(GRAPHS["barbell"], 0, 7),
    dt.datetime(2024, 2, 1, tzinfo=UTC): _relabel(GRAPHS["uneven"], 1000, 13),
    dt.datetime(2024, 3, 1, tzinfo=UTC): _relabel(random_edges(3), 2000, 31),
}
ALL_EDGES = sorted(e for edges in MONTHS.values() for e in edges)
NEAR_MISS = [BASE_ID + 9001, BASE_ID + 9002]  # each shares six videos with one edge's ends
MISSING_VIEWERS = {ALL_EDGES[0][0], NEAR_MISS[0]}  # deleted accounts: no viewers row
BOTS = {ALL_EDGES[3][1], ALL_EDGES[-1][0]}


def _ratings(rnd):
    rows = []
    next_id = [100]

    def rate(user, video, at, copies=1):
        for _ in range(copies):
            next_id[0] += 1
            delay = dt.timedelta(seconds=rnd.choice([5, 60, 3600, 2 * 86400 + 7]))
            row = (next_id[0], user, video, rnd.choice([None, 0.5, 3.0, 5.0]),
                   rnd.choice([None, "tv", "phone"]), at, at + delay)
            rows.append(row)
            if rnd.random() < 0.1:
                rows.append(row)  # a redelivered event repeats its whole row

    video = 10_000
    users_by_month = {}
    for month, edges in MONTHS.items():
        users = sorted({v for e in edges for v in e})
        users_by_month[month] = users
        for a, b in edges:
            for _ in range(7):
                video += 1
                for user in (a, b):
                    at = month + dt.timedelta(days=rnd.randint(0, 27), seconds=rnd.randint(0, 86399))
                    rate(user, video, at, copies=rnd.choice([1, 1, 2]))
        for user in users:
            rate(user, HOT_VIDEO, month + dt.timedelta(days=3, hours=user % 11), copies=rnd.choice([1, 3]))
    # near misses: five of the first edge's videos, plus the hot video
    jan = min(MONTHS)
    for user in NEAR_MISS:
        for v in range(10_001, 10_006):
            rate(user, v, jan + dt.timedelta(days=1, seconds=user % 977))
        rate(user, HOT_VIDEO, jan + dt.timedelta(days=2))
    # events without a video
    for user in ALL_EDGES[1]:
        next_id[0] += 1
        rows.append((next_id[0], user, None, 4.0, None, jan, jan + dt.timedelta(hours=1)))
    rnd.shuffle(rows)
    return rows


def write_tables(folder, seed=11):
    rnd = random.Random(seed)
    os.makedirs(folder, exist_ok=True)
    ts = pa.timestamp("us", tz="UTC")
    ratings = _ratings(rnd)
    pq.write_table(pa.table({
        "rating_id": pa.array([r[0] for r in ratings], pa.int64()),
        "user_id": pa.array([r[1] for r in ratings], pa.int64()),
        "video_id": pa.array([r[2] for r in ratings], pa.int64()),
        "rating": pa.array([r[3] for r in ratings], pa.float64()),
        "device": pa.array([r[4] for r in ratings], pa.string()),
        "rated_at": pa.array([r[5] for r in ratings], ts),
        "ingested_at": pa.array([r[6] for r in ratings], ts),
    }), f"{folder}/ratings.parquet")

    users = sorted({r[1] for r in ratings} - MISSING_VIEWERS)
    countries = [" us", "US ", "de", None, "De", "fr"]
    pq.write_table(pa.table({
        "user_id": pa.array(users, pa.int64()),
        "handle": [f"viewer-{u % 100_000}" for u in users],
        "country": [countries[i % len(countries)] for i in range(len(users))],
        "signed_up_at": pa.array([dt.datetime(2023, 5, 1, tzinfo=UTC)] * len(users), ts),
        "is_bot": [u in BOTS for u in users],
    }), f"{folder}/viewers.parquet")

    videos = sorted({r[2] for r in ratings if r[2] is not None})
    cats = ["music", "news", None, "sport"]
    pq.write_table(pa.table({
        "video_id": pa.array(videos, pa.int64()),
        "title": [f"  Title {v} " for v in videos],
        "category": [cats[v % len(cats)] for v in videos],
        "uploaded_at": pa.array([dt.datetime(2023, 1, 1, tzinfo=UTC)] * len(videos), ts),
        "duration_s": pa.array([60] * len(videos), pa.int32()),
    }), f"{folder}/videos.parquet")

    # declared links: the March graph, with reversed repeats, self links and a null end
    links = []
    for i, (a, b) in enumerate(MONTHS[max(MONTHS)]):
        links.append((a, b))
        if i % 3 == 0:
            links.append((b, a))
    links += [(ALL_EDGES[0][0], ALL_EDGES[0][0]), (ALL_EDGES[1][0], None)]
    pq.write_table(pa.table({
        "link_id": pa.array(range(1, len(links) + 1), pa.int64()),
        "user_a": pa.array([x[0] for x in links], pa.int64()),
        "user_b": pa.array([x[1] for x in links], pa.int64()),
        "kind": [["follow", "Friend ", "friend"][i % 3] for i in range(len(links))],
        "created_at": pa.array([dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(hours=i)
                                for i in range(len(links))], ts),
    }), f"{folder}/user_links.parquet")

    # export files: the February graph's pairs split over three files, with dirty lines
    records = sorted({(r[1], r[2]) for r in ratings if r[2] is not None and r[5].month == 2})
    items = sorted({v for _u, v in records})
    bucket = {v: i * 3 // len(items) for i, v in enumerate(items)}  # runs of videos per file
    thirds = [[rec for rec in records if bucket[rec[1]] == f] for f in range(3)]
    file_rows, line_rows = [], []
    for f, (chunk, header) in enumerate(zip(thirds, ["user,item,rating", "userId,movieId,rating\r",
                                                     "user,item,rating,ts"]), start=1):
        eol = "\r" if header.endswith("\r") else ""
        values = [header] + [f"{u},{v},3.5{eol}" for u, v in chunk]
        values[5:5] = [header, "", "42", f'"{chunk[0][0]}",{chunk[0][1]},1.0', f" {chunk[1][0]} ,{chunk[1][1]},"]
        for n, value in enumerate(values, start=1):
            line_rows.append((f, n, value))
        file_rows.append((f, f"ratings_{f}_0001.csv", ["export", "partner", "legacy"][f - 1],
                          dt.datetime(2024, 4, 4 - f, tzinfo=UTC), len(values) if f != 2 else None))
    pq.write_table(pa.table({
        "file_id": pa.array([x[0] for x in file_rows], pa.int64()),
        "file_name": [x[1] for x in file_rows],
        "source": [x[2] for x in file_rows],
        "received_at": pa.array([x[3] for x in file_rows], ts),
        "declared_lines": pa.array([x[4] for x in file_rows], pa.int64()),
    }), f"{folder}/rating_files.parquet")
    pq.write_table(pa.table({
        "file_id": pa.array([x[0] for x in line_rows], pa.int64()),
        "line_no": pa.array([x[1] for x in line_rows], pa.int64()),
        "value": [x[2] for x in line_rows],
    }), f"{folder}/rating_lines.parquet")
    return ratings, line_rows, file_rows
