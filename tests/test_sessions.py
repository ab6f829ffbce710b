"""Posting sessions against a plain-Python sessioniser, including bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from postmood.streaming.results import sessions

GAP = dt.timedelta(minutes=30)


def plain_sessions(posts):
    out = []
    by_author = {}
    for author, ts in posts:
        by_author.setdefault(author, []).append(ts)
    for author, times in by_author.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for ts in times[1:]:
            if ts - prev > GAP:
                out.append((author, start, prev, count))
                start, count = ts, 0
            count += 1
            prev = ts
        out.append((author, start, prev, count))
    return sorted(out)


def test_sessions_match_plain_python(spark):
    rng = random.Random(7)
    base = dt.datetime(2025, 12, 1)
    posts = []
    # One busy author posting every 29-31 minutes for days: long sessions over many buckets.
    t = base
    for _ in range(400):
        t += dt.timedelta(minutes=rng.choice([29, 30, 30, 31]), microseconds=rng.choice([0, 0, 1]))
        posts.append(("busy", t))
    # Exact-gap, tied and sparse posts.
    posts += [("a", base), ("a", base + GAP), ("a", base + 2 * GAP + dt.timedelta(microseconds=1)),
              ("a", base + 2 * GAP + dt.timedelta(microseconds=1))]
    posts += [("b", base + dt.timedelta(hours=h)) for h in range(0, 48, 5)]
    df = spark.createDataFrame(posts, "author_id string, created_at timestamp")
    got = sorted((r.author_id, r.session_start, r.session_end, r.posts)
                 for r in sessions(df).collect())
    assert got == plain_sessions(posts)
