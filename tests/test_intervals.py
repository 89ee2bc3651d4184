import random

from pyspark.sql import functions as F

from rangekit.operators import intervals as iv


def _random_ranges(rng, n, span, wide_every=7):
    rows = []
    for i in range(n):
        lo = rng.randint(0, span)
        size = rng.randint(-3, 40) if i % wide_every else rng.randint(0, span // 2)
        rows.append((i, lo, lo + size))
    rows.append((n, None, 5))
    rows.append((n + 1, 7, None))
    return rows


def test_point_in_range_matches_brute_force(spark):
    rng = random.Random(3)
    ranges = _random_ranges(rng, 120, 300_000)
    points = [(p,) for p in rng.sample(range(0, 320_000), 400)] + [(None,)]
    rdf = spark.createDataFrame(ranges, "rid long, lo long, hi long")
    pdf = spark.createDataFrame(points, "serial long")
    got = sorted(tuple(r) for r in iv.point_in_range_join(pdf, rdf).select("serial", "rid").collect())
    want = sorted((p, rid) for (p,) in points if p is not None for rid, lo, hi in ranges
                  if lo is not None and hi is not None and lo <= p <= hi)
    assert got == want


def test_overlap_join_matches_brute_force(spark):
    rng = random.Random(5)
    left = _random_ranges(rng, 80, 5_000)
    right = _random_ranges(rng, 90, 5_000) + [(999, 5, 9), (1000, 6, 9)]
    ldf = spark.createDataFrame(left, "a long, alo long, ahi long")
    rdf = spark.createDataFrame(right, "b long, blo long, bhi long")
    got = sorted(tuple(r) for r in iv.range_overlap_join(ldf, rdf, "alo", "ahi", "blo", "bhi")
                 .select("a", "b").collect())

    def ok(lo, hi):
        return lo is not None and hi is not None and lo <= hi

    want = sorted((a, b) for a, alo, ahi in left for b, blo, bhi in right
                  if ok(alo, ahi) and ok(blo, bhi) and alo <= bhi and blo <= ahi)
    assert got == want


def test_closed_interval_golden(spark):
    ldf = spark.createDataFrame([(1, 1, 5)], "a long, alo long, ahi long")
    rdf = spark.createDataFrame([(1, 5, 9), (2, 6, 9)], "b long, blo long, bhi long")
    got = [r.b for r in iv.range_overlap_join(ldf, rdf, "alo", "ahi", "blo", "bhi").collect()]
    assert got == [1]


def test_containment_golden(spark):
    outer = spark.createDataFrame([(1, 9)], "olo long, ohi long")
    inner = spark.createDataFrame([(1, 1, 9), (2, 2, 10), (3, 5, 4)], "i long, ilo long, ihi long")
    got = [r.i for r in iv.range_containment_join(outer, inner, "olo", "ohi", "ilo", "ihi").collect()]
    assert got == [1]


def test_expand_counts_and_inverted(spark):
    df = spark.createDataFrame([(1, 10, 12), (2, 5, 4), (3, 100, 25_099)], "r long, lo long, hi long")
    out = iv.expand_ranges(df)
    counts = {r.r: r.n for r in out.groupBy("r").agg(F.count("*").alias("n")).collect()}
    assert counts == {1: 3, 3: 25_000}
    assert out.where("r = 3").agg(F.countDistinct("serial")).first()[0] == 25_000


def test_gaps_golden_and_cover(spark):
    df = spark.createDataFrame([(1, 10), (11, 20), (50, 60)], "lo long, hi long")
    got = sorted(tuple(r) for r in iv.range_gaps(df, 1, 100).collect())
    assert got == [(21, 49), (61, 100)]


def test_gaps_cover_universe_random(spark):
    rng = random.Random(11)
    ranges = [(lo, hi) for _, lo, hi in _random_ranges(rng, 150, 60_000)]
    df = spark.createDataFrame(ranges, "lo long, hi long")
    gaps = [tuple(r) for r in iv.range_gaps(df, 100, 61_000).collect()]
    covered = set()
    for lo, hi in ranges:
        if lo is not None and hi is not None and lo <= hi:
            covered.update(range(max(lo, 100), min(hi, 61_000) + 1))
    want = []
    run = None
    for s in range(100, 61_001):
        if s not in covered:
            run = [s, s] if run is None else [run[0], s]
        elif run is not None:
            want.append(tuple(run))
            run = None
    if run is not None:
        want.append(tuple(run))
    assert sorted(gaps) == want


def test_merge_runs_random(spark):
    rng = random.Random(17)
    ranges = [(lo, hi) for _, lo, hi in _random_ranges(rng, 200, 40_000, wide_every=50)]
    df = spark.createDataFrame(ranges, "lo long, hi long")
    got = sorted(tuple(r) for r in iv.merge_ranges(df).select("run_lo", "run_hi").collect())
    ivs = sorted((lo, hi) for lo, hi in ranges if lo is not None and hi is not None and lo <= hi)
    want = []
    for lo, hi in ivs:
        if want and lo <= want[-1][1] + 1:
            want[-1][1] = max(want[-1][1], hi)
        else:
            want.append([lo, hi])
    assert got == [tuple(w) for w in want]


def test_maximal_ranges_golden(spark):
    df = spark.createDataFrame([("s", 1, 1, 3, 4), ("s", 2, 1, 1, 10), ("s", 3, 1, 2, 5), ("s", 4, 1, 8, 12)],
                               "session_id string, seq long, pos int, lo long, hi long")
    got = sorted((r.lo, r.hi) for r in iv.maximal_ranges(df, "session_id").collect())
    assert got == [(1, 10), (8, 12)]


def test_maximal_ranges_random(spark):
    rng = random.Random(23)
    rows = []
    for seq in range(300):
        lo = rng.randint(0, 9000)
        rows.append((f"s{seq % 3}", seq, 1, lo, lo + rng.randint(0, 30)))
        if seq % 10 == 0:
            rows.append((f"s{seq % 3}", seq, 2, lo, lo + 5))
    df = spark.createDataFrame(rows, "session_id string, seq long, pos int, lo long, hi long")
    got = sorted(tuple(r) for r in iv.maximal_ranges(df, "session_id")
                 .select("session_id", "seq", "pos").collect())
    want = []
    for s, seq, pos, lo, hi in rows:
        dropped = False
        for s2, seq2, pos2, lo2, hi2 in rows:
            if s2 != s or (seq2, pos2) == (seq, pos):
                continue
            if lo2 <= lo and hi <= hi2 and (lo2, hi2) != (lo, hi):
                dropped = True
            if (lo2, hi2) == (lo, hi) and (seq2, pos2) > (seq, pos):
                dropped = True
        if not dropped:
            want.append((s, seq, pos))
    assert got == sorted(want)


def test_widest_range_meets_everything(spark):
    left = spark.createDataFrame([(1, 1, 9_000_000_000_000_000_000), (2, 2**62, 2**63 - 1)], "a long, alo long, ahi long")
    right = spark.createDataFrame([(i, i * 10**8, i * 10**8 + 5) for i in range(1, 40)] + [(99, 2**62 + 7, 2**62 + 8)],
                                  "b long, blo long, bhi long")
    pairs = {(r.a, r.b) for r in iv.range_overlap_join(left, right, "alo", "ahi", "blo", "bhi").collect()}
    assert pairs == {(1, b) for b in [*range(1, 40), 99]} | {(2, 99)}
    points = right.select(F.col("blo").alias("serial"))
    assert iv.point_in_range_join(points, left, "serial", "alo", "ahi").count() == 41


def test_no_bin_holds_every_row_of_a_side(spark):
    wide = spark.createDataFrame([(1, 9_000_000_000_000_000_000)], "lo long, hi long")
    levels = iv.levels_in_use(wide, "lo", "hi")
    keys = F.explode(F.expr(iv._point_keys_sql("id", levels))).alias("k")
    sizes = [r["count"] for r in spark.range(10_000).select(keys).groupBy("k").count().collect()]
    assert len(levels) == 1 and sum(sizes) == 10_000 and max(sizes) < 1_000


def test_summary_without_pairs_matches_brute_force(spark):
    rng = random.Random(11)
    for span in (400, 90_000):
        queries, ranges = _random_ranges(rng, 120, span), _random_ranges(rng, 150, span)
        ranges += ranges[:20] + [(500, 1, 2**62)]
        q = spark.createDataFrame(queries, "q long, lo long, hi long")
        r = spark.createDataFrame(ranges, "id long, range_lo long, range_hi long")
        ok = [(i, lo, hi) for i, lo, hi in ranges if lo is not None and hi is not None and lo <= hi]
        met = {(lo, hi): [x for x in ok if x[1] <= hi and lo <= x[2]] for _, lo, hi in queries
               if lo is not None and hi is not None and lo <= hi}
        found = iv.overlap_summary(q, r, "lo", "hi", "range_lo", "range_hi", n=(F.sum, F.lit(1)),
                                   first=(F.min, F.struct("id", "range_lo")))
        assert {(x.lo, x.hi): (x.n, tuple(x.first)) for x in found.collect()} == {
            k: (len(v), min(v)[:2]) for k, v in met.items() if v}
        others = iv.smallest_others(q.withColumnRenamed("q", "own"), r, most=2).collect()
        wanted = {(own, lo, hi, i) for own, lo, hi in queries if (lo, hi) in met
                  for i in sorted({x[0] for x in met[lo, hi]} - {own})[:2]}
        assert {(x.own, x.lo, x.hi, x.id) for x in others} == wanted
        assert all(tuple(x.range) == min(m[1:] for m in met[x.lo, x.hi] if m[0] == x.id) for x in others)


def test_copies_of_a_range_form_no_pairs(spark):
    copies = spark.range(100_000).select(F.col("id"), F.lit(70).alias("range_lo"), F.lit(75).alias("range_hi"))
    queries = copies.select(F.col("id").alias("own"), F.lit(75).alias("lo"), F.lit(90).alias("hi"))
    found = iv.overlap_summary(queries, copies, "lo", "hi", "range_lo", "range_hi", n=(F.sum, F.lit(1)))
    assert [tuple(r) for r in found.collect()] == [(75, 90, 100_000)]
    others = iv.smallest_others(queries, copies)
    assert others.groupBy("id").count().orderBy("id").collect() == [(0, 99_999), (1, 1)]
