"""Interval operators on closed serial ranges, planned as equi-joins.

Spark runs a join on inequalities alone as a nested loop.  Every operator
here turns the interval test into an equi-join on *bins* of serials followed
by the exact test, so Catalyst can shuffle or broadcast it like any hash join.

Binning is multi-resolution: a range is stored at the finest level where it
spans fewer than ``MAX_BINS`` bins, so a range of ten cards and one of ten
quintillion both explode into a few dozen rows at most.  Which levels hold ranges is read
first (at most ``N_LEVELS`` numbers), so a point is looked up there only, each
(point, range) pair is found exactly once and no ``distinct`` is needed.  Bins of the
wide levels can hold most points of a table; they are split further.

``overlap_summary`` and ``smallest_others`` aggregate over all ranges that meet a
range without forming pairs: both sides meet in blocks that make up a range exactly.

Orderings over the whole serial line (merging runs, gaps, baskets) never use a
window without partition: they window within bins of ``lo`` and carry the
running maximum between bins through a per-bin summary, which has one row per
non-empty bin and stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranges import col, well_formed
from ..session import cut_lineage

# Bin widths are 2**shift serials, from 64 serials up to 2**62, sixteen times
# wider per level, so that any range of positive longs has a level.  Serials are dense and most ranges hold a few cards, so the finest
# bins must be narrow, or a bin collects hundreds of ranges and the join does
# quadratic work inside it.  A range sits at the first level where it spans
# at most MAX_BINS bins.
BASE_SHIFT = 6
LEVEL_STEP = 4
N_LEVELS = 15
LEVEL_SHIFTS = tuple(BASE_SHIFT + LEVEL_STEP * k for k in range(N_LEVELS))
MAX_BINS = 32
# Bins from this level on (1 Gi serials and more) are split into SPLITS parts: points are dealt to one, ranges stand in all.
WIDE_LEVEL = 6
SPLITS = 16
# Blocks that make up ranges exactly grow sixteenfold per level, from single serials.
BLOCK_STEP = 4
BLOCK_LEVELS = 16
# Width (as a shift) of the bins used to split whole-line orderings.
ORDER_BIN_SHIFT = 12
# Serials per chunk when expanding ranges into single serials.
EXPAND_CHUNK = 10_000
# Spark sizes a side by the table below it and misses the rows that ranges are exploded into.  A side of
# at most so many rows is copied to every task; beyond that, both sides are shuffled.
FEW_ROWS = 100_000
# Blocks that a range is expected to have, for that decision.
BLOCKS_PER_RANGE = 20


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _level_sql(lo: str, hi: str) -> str:
    """Finest level where the range spans at most ``MAX_BINS`` bins.

    Coarser levels never need more bins, so the level is the number of finer
    levels that need too many: a flat sum, which keeps generated code small.
    Built as SQL text so the expression costs one call to construct.
    """
    lo, hi = _q(lo), _q(hi)
    terms = [f"CAST(shiftright({hi}, {s}) - shiftright({lo}, {s}) >= {MAX_BINS} AS INT)" for s in LEVEL_SHIFTS[:-1]]
    return "(" + " + ".join(terms) + ")"


def _bins_sql(lo: str, hi: str, level: str) -> str:
    shift = f"({BASE_SHIFT} + {LEVEL_STEP} * {level})"
    return f"sequence(shiftright({_q(lo)}, {shift}), shiftright({_q(hi)}, {shift}))"


class _Levels(NamedTuple):
    """What is known of a side's well-formed ranges before they are joined."""
    used: list[int]   # levels that hold at least one
    first: int | None  # first serial of all
    last: int | None   # last serial of all
    ranges: int       # how many there are
    keys: int         # rows they are exploded into


def _levels(ranges: DataFrame, lo: str, hi: str) -> _Levels:
    keys = F.expr(f"size({_keyed_bins_sql(lo, hi)})")
    found = (ranges.where(well_formed(lo, hi)).groupBy(F.expr(_level_sql(lo, hi)).alias("level"))
             .agg(F.min(col(lo)).alias("first"), F.max(col(hi)).alias("last"), F.count(F.lit(1)).alias("ranges"),
                  F.sum(keys).alias("keys")).collect())
    return _Levels(sorted(r["level"] for r in found), min((r["first"] for r in found), default=None),
                   max((r["last"] for r in found), default=None), sum(r["ranges"] for r in found), sum(r["keys"] for r in found))


def levels_in_use(ranges: DataFrame, lo: str, hi: str) -> list[int]:
    """Levels that hold at least one of the well-formed ranges."""
    return _levels(ranges, lo, hi).used


def _sized(left: DataFrame, left_rows: int | None, right: DataFrame, right_rows: int) -> tuple[DataFrame, DataFrame]:
    """Both sides of an inner join, hinted by their rows (None: many): a small one is copied to every task, two large ones are shuffled."""
    if right_rows <= FEW_ROWS and (left_rows is None or right_rows <= left_rows):
        return left, right.hint("broadcast")
    if left_rows is not None and left_rows <= FEW_ROWS:
        return left.hint("broadcast"), right
    return left.hint("merge"), right


def _keyed_bins_sql(lo: str, hi: str, role: int = 0) -> str:
    """Array of ``(role, l, b, part)``: the range's level and each bin it covers there, in all parts."""
    lvl = _level_sql(lo, hi)
    parts = f"sequence(0, IF({lvl} >= {WIDE_LEVEL}, {SPLITS - 1}, 0))"
    return (f"flatten(transform({_bins_sql(lo, hi, lvl)}, b -> transform({parts}, "
            f"part -> named_struct('role', {role}, 'l', {lvl}, 'b', b, 'part', part))))")


def _point_keys_sql(point: str, levels: Sequence[int], role: int = 0) -> str:
    """Array of the point's ``(role, l, b, part)`` at each of the levels."""
    keys = []
    for k in levels:
        part = f"CAST(pmod(xxhash64({_q(point)}), {SPLITS}) AS INT)" if k >= WIDE_LEVEL else "0"
        keys.append(f"named_struct('role', {role}, 'l', {k}, 'b', shiftright({_q(point)}, {LEVEL_SHIFTS[k]}), 'part', {part})")
    empty = "CAST(array() AS array<struct<role: int, l: int, b: bigint, part: int>>)"
    return f"array({', '.join(keys)})" if keys else empty


def kept_ranges(ranges: DataFrame) -> DataFrame:
    """Materialise ranges that were parsed from lists.

    Spark takes their size for that of the lists, so many of them are marked to be shuffled by joins.
    """
    kept = cut_lineage(ranges)
    return kept.hint("merge") if kept.count() > FEW_ROWS else kept


def _range_bins(ranges: DataFrame, lo: str, hi: str, outer: bool = False) -> DataFrame:
    """Ranges with one row per key ``__rk``.

    With ``outer`` a range that is not well formed keeps one row with a NULL
    key, which matches nothing; otherwise such ranges are dropped.
    """
    keys = F.expr(_keyed_bins_sql(lo, hi))
    wf = well_formed(lo, hi)
    if outer:
        return ranges.select("*", F.explode_outer(F.when(wf, keys)).alias("__rk"))
    return ranges.where(wf).select("*", F.explode(keys).alias("__rk"))


def _point_bins(points: DataFrame, point: str, levels: _Levels) -> DataFrame:
    """Points with one row per level that the ranges use, keyed ``__pk``.

    Points outside the stretch of all ranges are left out by a filter that reaches the scan, so
    files laid out by serial are skipped.
    """
    near = col(point).between(levels.first, levels.last) if levels.used else col(point).isNotNull()
    return points.where(near).select("*", F.explode(F.expr(_point_keys_sql(point, levels.used))).alias("__pk"))


def _same_bin() -> Column:
    return ((F.col("__pk.l") == F.col("__rk.l")) & (F.col("__pk.b") == F.col("__rk.b"))
            & (F.col("__pk.part") == F.col("__rk.part")))


def point_in_range_join(points: DataFrame, ranges: DataFrame, point: str = "serial",
                        lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Pairs ``(point row, range row)`` with ``lo <= point <= hi``.

    Ranges that are not well formed and NULL points match nothing.  A point in
    two ranges gives two rows.  Column names of the two sides must differ.
    """
    levels = _levels(ranges, lo, hi)
    p, r = _sized(_point_bins(points, point, levels), None, _range_bins(ranges, lo, hi), levels.keys)
    cond = _same_bin() & col(point).between(col(lo), col(hi))
    return p.join(r, cond, "inner").drop("__pk", "__rk")


def per_range_aggregate(points: DataFrame, ranges: DataFrame, keys: Sequence[str],
                        aggs: Sequence[Column], point: str = "serial", lo: str = "lo",
                        hi: str = "hi", keep_repeats: bool = True) -> DataFrame:
    """One row per range row with aggregates over the points inside it.

    ``keys`` are the range columns to keep (they must include ``lo`` and
    ``hi``).  Equal range rows are aggregated once and, with ``keep_repeats``,
    given back as many times as they occur.  Ranges with no point inside, and
    ranges that are not well formed, see an empty input: write the aggregates
    so that they ignore NULL point columns (``count(x)``, ``count_if``,
    ``sum``, ``min``).
    """
    keys = list(keys)
    distinct = ranges.groupBy(*keys).agg(F.count(F.lit(1)).alias("__mult"))
    r = _range_bins(distinct, lo, hi, outer=True)
    levels = _levels(ranges, lo, hi)
    p = _point_bins(points, point, levels)
    if levels.keys > FEW_ROWS:
        p = p.hint("merge")
    cond = _same_bin() & col(point).between(col(lo), col(hi))
    stats = r.join(p, cond, "left").groupBy(*keys, "__mult").agg(*aggs)
    out_cols = [c for c in stats.columns if c != "__mult"]
    if keep_repeats:
        stats = stats.select("*", F.explode(F.array_repeat(F.lit(True), F.col("__mult").cast("int"))).alias("__rep"))
    return stats.select(*out_cols)


def range_overlap_join(left: DataFrame, right: DataFrame, left_lo: str, left_hi: str,
                       right_lo: str, right_hi: str) -> DataFrame:
    """Pairs of well-formed ranges that share at least one serial.

    Two closed ranges overlap exactly when one's ``lo`` lies in the other, and
    both hold at once only when the ``lo`` are equal.  So a pair is found
    either as "left ``lo`` inside right" (role 0) or as "right ``lo`` inside
    left, right ``lo`` after left ``lo``" (role 1).  Both roles run in one
    equi-join on ``(role, level, bin)``, each input is read once, and each
    overlapping pair comes out exactly once.  Column names of the two sides
    must differ.
    """
    def keyed(side: DataFrame, lo: str, hi: str, point_role: int, levels: list[int], name: str) -> DataFrame:
        keys = f"concat({_point_keys_sql(lo, levels, point_role)}, {_keyed_bins_sql(lo, hi, 1 - point_role)})"
        return side.where(well_formed(lo, hi)).select("*", F.explode(F.expr(keys)).alias(name))

    of_left, of_right = _levels(left, left_lo, left_hi), _levels(right, right_lo, right_hi)
    lw, rw = _sized(keyed(left, left_lo, left_hi, 0, of_right.used, "__pk"), of_left.keys + of_left.ranges * len(of_right.used),
                    keyed(right, right_lo, right_hi, 1, of_left.used, "__rk"), of_right.keys + of_right.ranges * len(of_left.used))
    role = F.col("__pk.role")
    cond = ((role == F.col("__rk.role")) & _same_bin()
            & (((role == 0) & col(left_lo).between(col(right_lo), col(right_hi)))
               | ((role == 1) & col(right_lo).between(col(left_lo), col(left_hi))
                  & (col(right_lo) != col(left_lo)))))
    return lw.join(rw, cond, "inner").drop("__pk", "__rk")


def _widest_and_count(ranges: DataFrame, lo: str, hi: str) -> tuple[int, int]:
    """Serials between the bounds of the widest well-formed range, and how many ranges there are."""
    widest, n = ranges.where(well_formed(lo, hi)).agg(F.max(col(hi) - col(lo)), F.count(F.lit(1))).first()
    return int(widest or 0), n


def _blocks_sql(lo: str, hi: str, top: int, role: int) -> str:
    """Array of ``(role, l, b)``: the largest aligned blocks that together hold exactly the serials from lo to hi."""
    runs = []
    for level in range(top + 1):
        shift = level * BLOCK_STEP
        first, last = f"(shiftright({lo} - 1, {shift}) + 1)", f"shiftright({hi} - {(1 << shift) - 1}, {shift})"
        if level == top:
            bounds = [(first, last)]
        else:  # whole blocks of the next level are left to it
            up, wide = shift + BLOCK_STEP, 1 << BLOCK_STEP
            next_first, next_last = f"(shiftright({lo} - 1, {up}) + 1)", f"shiftright({hi} - {(1 << up) - 1}, {up})"
            covered = f"{next_first} <= {next_last}"
            bounds = [(first, f"IF({covered}, {next_first} * {wide} - 1, {last})"),
                      (f"IF({covered}, {next_last} * {wide} + {wide}, {last} + 1)", last)]
        runs += [f"IF({a} <= {b}, transform(sequence({a}, {b}), b -> named_struct('role', {role}, 'l', {level}, 'b', b)), array())"
                 for a, b in bounds]
    return f"concat({', '.join(runs)})"


def _holders_sql(point: str, top: int, role: int) -> str:
    """Array of ``(role, l, b)``: the block of every level that holds the point."""
    return "array(" + ", ".join(f"named_struct('role', {role}, 'l', {level}, 'b', shiftright({point}, {level * BLOCK_STEP}))"
                                for level in range(top + 1)) + ")"


def _meeting_blocks(queries: DataFrame, ranges: DataFrame, lo: str, hi: str, range_lo: str,
                    range_hi: str) -> tuple[DataFrame, DataFrame]:
    """Both sides with a row per block ``__k`` in which a query meets the ranges it shares serials with, each once.

    A range that holds the query's ``lo`` has exactly one block with it (role 0); any
    other starts inside the query after ``lo``, in exactly one block of that stretch (role 1).
    """
    (widest, n_queries), (range_widest, n_ranges) = _widest_and_count(queries, lo, hi), _widest_and_count(ranges, range_lo, range_hi)
    # The largest blocks fit into the widest range of both sides.
    top = min(BLOCK_LEVELS - 1, (max(widest, range_widest) + 1).bit_length() // BLOCK_STEP)
    q_lo, q_hi, r_lo, r_hi = map(_q, (lo, hi, range_lo, range_hi))
    held = F.expr(f"concat({_blocks_sql(r_lo, r_hi, top, 0)}, {_holders_sql(r_lo, top, 1)})")
    asked = F.expr(f"concat({_holders_sql(q_lo, top, 0)}, IF({q_lo} < {q_hi}, "
                   f"{_blocks_sql(f'({q_lo} + 1)', q_hi, top, 1)}, array()))")
    return _sized(queries.where(well_formed(lo, hi)).select("*", F.explode(asked).alias("__k")), n_queries * BLOCKS_PER_RANGE,
                  ranges.where(well_formed(range_lo, range_hi)).select("*", F.explode(held).alias("__k")), n_ranges * BLOCKS_PER_RANGE)


def overlap_summary(queries: DataFrame, ranges: DataFrame, lo: str, hi: str, range_lo: str, range_hi: str,
                    **measures: tuple[Callable[[str], Column], Column]) -> DataFrame:
    """Aggregates over all ranges that share a serial with each distinct query range, without pairs of ranges.

    ``measures`` maps a name to an aggregate that can be taken in parts (``F.sum``, ``F.min``,
    ``F.max``) and a column of ``ranges``.  Returns ``lo``, ``hi`` and the measures; queries that meet
    nothing have no row.  Ranges are summed up per block first, so copies of a range cost no more than one.
    """
    asked, held = _meeting_blocks(queries.select(lo, hi).distinct(), ranges.withColumns(
        {name: column for name, (_, column) in measures.items()}), lo, hi, range_lo, range_hi)
    merged = [take(name).alias(name) for name, (take, _) in measures.items()]
    return asked.join(held.groupBy("__k").agg(*merged), "__k").groupBy(lo, hi).agg(*merged)


def smallest_others(queries: DataFrame, ranges: DataFrame, keys: Sequence[str] = (), most: int = 1) -> DataFrame:
    """For each query, the ``most`` smallest ``id`` of ranges that share a serial with it, other than its own.

    ``queries`` has ``own, lo, hi`` and ``ranges`` has ``id, range_lo, range_hi``; both have the
    ``keys``, which must agree.  ``own`` is not among the ids found.  Returns ``keys, own, lo, hi, id``
    and ``range``, the smallest ``(range_lo, range_hi)`` of that id that meets the query.
    No pairs of ranges are formed: each block keeps its ``most + 1`` smallest ids.
    """
    asked, held = _meeting_blocks(queries.select(*keys, "own", "lo", "hi").distinct(), ranges, "lo", "hi", "range_lo", "range_hi")
    first = Window.partitionBy(*keys, "__k").orderBy("id")
    held = (held.groupBy(*keys, "__k", "id").agg(F.min(F.struct("range_lo", "range_hi")).alias("range"))
            .withColumn("__place", F.row_number().over(first)).where(F.col("__place") <= most + 1).drop("__place"))
    query = [*keys, "own", "lo", "hi"]
    found = (asked.join(held, [*keys, "__k"]).where(~F.col("id").eqNullSafe(F.col("own")))
             .groupBy(*query, "id").agg(F.min("range").alias("range")))
    return (found.withColumn("__place", F.row_number().over(Window.partitionBy(*query).orderBy("id")))
            .where(F.col("__place") <= most).drop("__place"))


def range_containment_join(outer: DataFrame, inner: DataFrame, outer_lo: str, outer_hi: str,
                           inner_lo: str, inner_hi: str) -> DataFrame:
    """Pairs where the inner range lies within the outer one; equal ranges match."""
    iw = inner.where(well_formed(inner_lo, inner_hi))
    return (point_in_range_join(iw.withColumn("__p", col(inner_lo)), outer, "__p", outer_lo, outer_hi)
            .where(col(inner_hi) <= col(outer_hi)).drop("__p"))


def expand_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi", serial: str = "serial",
                  chunk: int = EXPAND_CHUNK) -> DataFrame:
    """One row per serial of each well-formed range; inverted ranges give none.

    Ranges are first cut into chunks of at most ``chunk`` serials and the
    chunks are spread over tasks, so one huge range does not land on one task.
    The serials are never copied to every task by a join, whatever the size of the ranges' table.
    """
    starts = F.sequence(col(lo), col(hi), F.lit(chunk).cast("long"))
    chunks = (ranges.where(well_formed(lo, hi))
              .withColumn("__c", F.explode(starts))
              .repartition("__c"))
    last = F.least(F.col("__c") + F.lit(chunk - 1), col(hi))
    return chunks.withColumn(serial, F.explode(F.sequence(F.col("__c"), last))).drop("__c").hint("merge")


def _bin_carry(summary: DataFrame, partition: Sequence[str], bin_col: str, value: str,
               out: str, fn=F.max) -> DataFrame:
    """Running ``fn(value)`` over the bins strictly before each bin."""
    w = Window.orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    if partition:
        w = Window.partitionBy(*partition).orderBy(bin_col).rowsBetween(Window.unboundedPreceding, -1)
    return summary.withColumn(out, fn(value).over(w)).drop(value)


def range_runs(ranges: DataFrame, lo: str = "lo", hi: str = "hi",
               merge_touching: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Map each distinct ``lo`` of the well-formed ranges to the run it starts in.

    Runs are the maximal stretches covered by overlapping ranges (and, with
    ``merge_touching``, ranges where one ends just before the next begins).
    Returns ``(lo, run_lo, max_hi)`` with one row per distinct ``lo``; the run's
    upper end is the largest ``max_hi`` of its rows.

    Only the largest ``hi`` per ``lo`` matters for the merge, so equal starts
    are combined first (map-side), which also defuses hot, repeated ranges.
    """
    keys = list(keys)
    starts = (ranges.where(well_formed(lo, hi))
              .groupBy(*keys, col(lo).alias("__lo")).agg(F.max(col(hi)).alias("__hi"))
              .withColumn("__b", F.shiftright("__lo", ORDER_BIN_SHIFT)))
    carry_hi = _bin_carry(starts.groupBy(*keys, "__b").agg(F.max("__hi").alias("__bmax")),
                          keys, "__b", "__bmax", "__carry_hi")
    s = starts.join(carry_hi, [*keys, "__b"])
    w_before = Window.partitionBy(*keys, "__b").orderBy("__lo").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.greatest(F.max("__hi").over(w_before), F.col("__carry_hi"))
    adj = 1 if merge_touching else 0
    s = s.withColumn("__start", prev.isNull() | (F.col("__lo") > prev + F.lit(adj)))
    w_upto = Window.partitionBy(*keys, "__b").orderBy("__lo").rowsBetween(Window.unboundedPreceding, 0)
    start_lo = F.when(F.col("__start"), F.col("__lo"))
    s = s.withColumn("__run_in", F.max(start_lo).over(w_upto))
    carry_start = _bin_carry(s.groupBy(*keys, "__b").agg(F.max(start_lo).alias("__bs")),
                             keys, "__b", "__bs", "__carry_start")
    s = s.join(carry_start, [*keys, "__b"])
    return s.select(*keys, F.col("__lo").alias(lo), F.coalesce("__run_in", "__carry_start").alias("run_lo"),
                    F.col("__hi").alias("max_hi"))


def merge_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi",
                 merge_touching: bool = True, keys: Sequence[str] = ()) -> DataFrame:
    """Maximal disjoint runs ``(run_lo, run_hi)`` covering the union of the ranges, per ``keys``."""
    return (range_runs(ranges, lo, hi, merge_touching, keys)
            .groupBy(*keys, "run_lo").agg(F.max("max_hi").alias("run_hi")))


def range_gaps(ranges: DataFrame, universe_lo: int, universe_hi: int,
               lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Maximal runs ``(gap_lo, gap_hi)`` of the universe that no well-formed range covers.

    Ranges are clipped to the universe; two one-serial sentinels just outside
    it make the gaps before the first and after the last range ordinary gaps
    between neighbouring runs.
    """
    spark = ranges.sparkSession
    clipped = (ranges.where(well_formed(lo, hi))
               .select(F.greatest(col(lo), F.lit(universe_lo)).alias("lo"),
                       F.least(col(hi), F.lit(universe_hi)).alias("hi"))
               .where(F.col("lo") <= F.col("hi")))
    sentinels = spark.createDataFrame([(universe_lo - 1, universe_lo - 1),
                                       (universe_hi + 1, universe_hi + 1)], "lo long, hi long")
    runs = merge_ranges(clipped.unionByName(sentinels)).withColumn(
        "__b", F.shiftright("run_lo", ORDER_BIN_SHIFT))
    w = Window.partitionBy("__b").orderBy("run_lo")
    runs = runs.withColumn("__next", F.lead("run_lo").over(w))
    first_in_bin = runs.groupBy("__b").agg(F.min("run_lo").alias("__bmin"))
    nxt = first_in_bin.withColumn("__next_bin", F.lead("__bmin").over(Window.orderBy("__b"))).drop("__bmin")
    runs = runs.join(nxt, "__b").withColumn("__nlo", F.coalesce("__next", "__next_bin"))
    return (runs.where(F.col("__nlo").isNotNull())
            .select((F.col("run_hi") + 1).alias("gap_lo"), (F.col("__nlo") - 1).alias("gap_hi"))
            .where(F.col("gap_lo") <= F.col("gap_hi")))


def maximal_ranges(drafts: DataFrame, key: str, lo: str = "lo", hi: str = "hi",
                   latest_first: Sequence[str] = ("seq", "pos")) -> DataFrame:
    """Keep the well-formed ranges of each ``key`` that no other range contains.

    Partial overlaps both stay; of equal ranges only the latest (by
    ``latest_first``, descending) stays.  Ordered by ``lo`` ascending, ``hi``
    descending and latest first, a range is kept exactly when its ``hi``
    exceeds every ``hi`` before it.  The running maximum is computed within
    bins of ``lo`` and carried between bins, so one busy key is still split.
    """
    d = drafts.where(well_formed(lo, hi)).withColumn("__b", F.shiftright(col(lo), ORDER_BIN_SHIFT))
    order = [col(lo).asc(), col(hi).desc()] + [F.col(c).desc() for c in latest_first]
    w = Window.partitionBy(key, "__b").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__prev", F.max(col(hi)).over(w))
    carry = _bin_carry(d.groupBy(key, "__b").agg(F.max(col(hi)).alias("__bmax")),
                       [key], "__b", "__bmax", "__carry")
    d = d.join(carry, [key, "__b"])
    prev = F.greatest("__prev", "__carry")
    return d.where(prev.isNull() | (col(hi) > prev)).drop("__b", "__prev", "__carry")
