import datetime as dt
import random

from topicloom.streaming import sessions

T0 = dt.datetime(2024, 3, 1)


def by_hand(articles, gap):
    """(source, start, end, n) from (link, source, moment) rows; only the first of each link counts."""
    seen, moments = set(), {}
    for link, source, at in articles:
        if link not in seen and at:
            moments.setdefault(source, []).append(at)
        seen.add(link)
    out = []
    for source, times in moments.items():
        times.sort()
        run = [times[0]]
        for t in times[1:]:
            if t - run[-1] > dt.timedelta(minutes=gap):
                out.append((source, run[0], run[-1], len(run)))
                run = []
            run.append(t)
        out.append((source, run[0], run[-1], len(run)))
    return sorted(out)


def test_stream_in_any_order_equals_sessions_by_hand(spark, tmp_path):
    rng = random.Random(8)
    # Made-up articles: unordered times to the minute, repeated links, undated ones, and gaps of exactly an hour.
    articles = [(f"l{rng.randrange(500)}", rng.choice("aab"), rng.choice([None] + [T0 + dt.timedelta(minutes=rng.randrange(20_000))] * 9)) for _ in range(600)]
    articles += [("x1", "c", T0), ("x3", "c", T0 + dt.timedelta(minutes=121)), ("x2", "c", T0 + dt.timedelta(minutes=60)), ("x4", "c", T0 + dt.timedelta(minutes=181))]
    root = str(tmp_path)

    def land_and_run(start, stop):
        rows = [(i, "t", link, at and at.strftime("%d %b %Y %H:%M:%S +0000"), None, None, source) for i, (link, source, at) in enumerate(articles)][start:stop]
        spark.createDataFrame(rows, sessions.ARTICLE_SCHEMA).coalesce(1).write.mode("append").parquet(root + "/landing")
        sessions.session_stream(spark, root + "/landing", root + "/out", root + "/checkpoint")

    land_and_run(0, 250)
    land_and_run(250, 602)
    land_and_run(602, None)
    got = sorted(tuple(r) for r in sessions.publishing_sessions(spark, root + "/out").collect())
    assert got == by_hand(articles, 60)
    assert [r[3] for r in got if r[0] == "c"] == [2, 2]
