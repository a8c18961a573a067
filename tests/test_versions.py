"""Overlapping version pairs against a brute-force pairwise check on made-up versions."""

import datetime as dt

from ledgerline.operators.versions import overlapping_pairs, version_at


def _d(s):
    return None if s is None else dt.date.fromisoformat(s)


# Made up for the test: open ends, a repeated row, two versions sharing a start, a version
# ending on the day the next starts, one nested inside another, and a long non-overlapping chain.
ROWS = [
    (1, "2018-01-01", "2018-01-10"), (1, "2018-01-05", "2018-01-20"), (1, "2018-01-05", "2018-01-06"),
    (1, "2018-01-10", None), (1, "2018-01-10", None), (1, "2018-02-01", "2018-02-01"),
    (2, "2018-01-01", None), (2, "2018-01-02", None),
    (3, "2018-01-01", "2018-01-01"), (3, "2018-01-02", "2018-01-02"),
    (4, "2018-01-01", "2018-12-31"), (4, "2018-03-01", "2018-03-31"), (4, "2018-06-01", "2018-06-30"),
] + [(5, (dt.date(2018, 1, 1) + dt.timedelta(days=i)).isoformat(),
      (dt.date(2018, 1, 1) + dt.timedelta(days=i)).isoformat()) for i in range(40)]


def _brute(rows):
    v = sorted({(k, _d(s), _d(e)) for k, s, e in rows}, key=lambda x: (x[0], x[1], x[2] or dt.date.max))
    out = []
    for ka, sa, ea in v:
        for kb, sb, eb in v:
            if ka == kb and sa < sb and (ea is None or sb <= ea):
                out.append((ka, sa, ea, sb, eb))
    return sorted(out, key=str)


def test_overlapping_pairs_match_brute_force(spark):
    df = spark.createDataFrame([(k, _d(s), _d(e)) for k, s, e in ROWS], "id bigint, s date, e date")
    got = sorted((tuple(r) for r in overlapping_pairs(df, "id", "s", "e").collect()), key=str)
    want = _brute(ROWS)
    assert got == want
    assert not [p for p in got if p[0] == 5]
    assert len([p for p in got if p[0] == 1]) == 5


def test_a_point_meets_only_the_version_at_its_day(spark):
    # Made up for the test: key 2 has one version, which starts after the point; key 3 has none.
    versions = spark.createDataFrame([(1, _d("2018-01-05"), "a"), (1, _d("2018-01-05"), "a"), (1, _d("2018-01-10"), "b"),
                                      (2, _d("2018-03-01"), "c")], "id bigint, start date, name string")
    days = ["2018-01-01", "2018-01-05", "2018-01-09", "2018-01-10", "2018-02-01"]
    points = spark.createDataFrame([(k, _d(day)) for k in (1, 2, 3) for day in days], "id bigint, day date")
    found = version_at(points, versions, "id", "day", ["name"], "start")
    assert sorted(map(tuple, found.collect())) == [(1, _d(day), name) for day, name in zip(days, "aaabb")] + [(2, _d(day), "c") for day in days]
    # Points are not grouped, whatever their number and width.
    assert "Aggregate [id" not in found._jdf.queryExecution().optimizedPlan().toString().split("Join")[0]
