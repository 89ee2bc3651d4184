"""Claims of live requests on serials: overlaps, coverage, clusters, admission."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import constants as K
from ..functions.ranges import well_formed
from ..session import cut_lineage
from .intervals import expand_ranges, kept_ranges, merge_ranges, overlap_summary, range_overlap_join, range_runs, smallest_others


def active_ranges(request_ranges: DataFrame, requests: DataFrame) -> DataFrame:
    """Ranges of requests that exist and are not cancelled; repeats stay."""
    live = requests.where(F.col("status") != K.REQ_CANCELLED).select("request_id", "status")
    return request_ranges.join(live, "request_id").select("request_id", "lo", "hi", "face_value", "status")


def live_ranges(request_ranges: DataFrame, requests: DataFrame) -> DataFrame:
    """Well-formed ranges of live requests."""
    return active_ranges(request_ranges, requests).where(well_formed())


def request_overlap_codes(live: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per live request: 1 when two of its own ranges overlap, 2 when one overlaps
    another live request (2 wins), else 0, with the smallest witness pair.

    A range row never pairs with itself, but two equal rows of one request do.
    With ``requests``, every live request gets a row, code 0 if it has no pair.
    Partners come from ``smallest_others``, so many overlapping claims form no pairs.
    """
    rows = live.where(well_formed()).groupBy("request_id", "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    bounds = [F.col("lo").alias("range_lo"), F.col("hi").alias("range_hi")]
    # Ids start with what must differ: the request for foreign partners, the range for a request's own ones.
    foreign = smallest_others(
        rows.select(F.col("request_id").alias("own"), "lo", "hi"),
        rows.select(F.col("request_id").alias("id"), *bounds))
    itself = F.struct(F.col("lo"), F.col("hi"))
    own = smallest_others(
        rows.select("request_id", itself.alias("own"), "lo", "hi"),
        rows.select("request_id", itself.alias("id"), *bounds), keys=["request_id"])
    own = own.select("request_id", "lo", "hi", F.col("id").alias("range"))
    repeated = rows.where("n > 1").select("request_id", "lo", "hi", itself.alias("range"))
    within = own.unionByName(repeated).select(
        "request_id", F.lit(1).alias("kind"),
        F.struct("lo", "hi", F.col("request_id").alias("other_request_id"), F.col("range.lo").alias("other_lo"),
                 F.col("range.hi").alias("other_hi")).alias("w"))
    across = foreign.select(
        F.col("own").alias("request_id"), F.lit(2).alias("kind"),
        F.struct("lo", "hi", F.col("id").alias("other_request_id"), F.col("range.range_lo").alias("other_lo"),
                 F.col("range.range_hi").alias("other_hi")).alias("w"))
    best = within.unionByName(across).groupBy("request_id").agg(F.min(F.struct(-F.col("kind"), "w")).alias("b"))
    per = best.select("request_id", (-F.col("b.col1")).cast("int").alias("code"), F.col("b.w").alias("w"))
    if requests is not None:
        ids = requests.where(F.col("status") != K.REQ_CANCELLED).select("request_id").distinct()
        per = ids.join(per, "request_id", "left").withColumn("code", F.coalesce(F.col("code"), F.lit(0)).cast("int"))
    return per.select("request_id", "code", "w.lo", "w.hi", "w.other_request_id", "w.other_lo", "w.other_hi")


def reopen_conflicts(request_ranges: DataFrame, requests: DataFrame) -> DataFrame:
    """For each cancelled request, the lowest-numbered live request overlapping it now."""
    rr = request_ranges.where(well_formed()).join(requests.select("request_id", "status"), "request_id")
    cancelled = rr.where(F.col("status") == K.REQ_CANCELLED).select("request_id", "lo", "hi").distinct()
    live = rr.where(F.col("status") != K.REQ_CANCELLED).select(
        F.col("request_id").alias("rid"), F.col("lo").alias("range_lo"), F.col("hi").alias("range_hi"))
    met = overlap_summary(cancelled, live, "lo", "hi", "range_lo", "range_hi",
                          first=(F.min, F.struct("rid", "range_lo", "range_hi")))
    best = cancelled.join(met, ["lo", "hi"]).groupBy("request_id").agg(F.min("first").alias("b"))
    return best.select("request_id", F.col("b.rid").alias("blocking_request_id"),
                       F.col("b.range_lo").alias("blocking_lo"), F.col("b.range_hi").alias("blocking_hi"))


def double_claimed_serials(live: DataFrame) -> DataFrame:
    """Serials inside ranges of two or more different live requests.

    Only serials in runs (maximal overlapping stretches) that hold ranges of
    at least two requests are expanded, so singly-claimed stock costs no
    expansion; the per-serial count is a two-stage distinct aggregate.
    """
    lw = live.where(well_formed()).select("request_id", "lo", "hi")
    runs = range_runs(lw, merge_touching=False).select("lo", "run_lo")
    tagged = lw.join(runs, "lo")
    shared_runs = (tagged.groupBy("run_lo").agg(F.countDistinct("request_id").alias("__nreq"))
                   .where(F.col("__nreq") > 1).select("run_lo"))
    candidates = tagged.join(shared_runs, "run_lo", "left_semi").select("request_id", "lo", "hi").distinct()
    serials = expand_ranges(candidates).select("serial", "request_id").distinct()
    return (serials.groupBy("serial").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("request_id").alias("first_request_id"),
        F.max("request_id").alias("last_request_id"))
        .where(F.col("n_requests") >= 2))


def claimed_coverage(live: DataFrame) -> DataFrame:
    """Maximal disjoint runs of claimed serials; touching ranges merge.

    Returns ``run_lo, run_hi, n_ranges, n_requests``.
    """
    lw = live.where(well_formed()).select("request_id", "lo", "hi")
    runs = range_runs(lw, merge_touching=True)
    tagged = lw.join(runs.select("lo", "run_lo"), "lo")
    return tagged.groupBy("run_lo").agg(
        F.max("hi").alias("run_hi"), F.count(F.lit(1)).alias("n_ranges"),
        F.countDistinct("request_id").alias("n_requests"))


def claimed_stock_conflicts(live: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per request and distinct warehouse range that share serials: how many, the first and the last.

    A request's ranges are merged first, so a serial in two of them counts once.
    """
    claims = merge_ranges(live, keys=["request_id"])
    stock = warehouse.where(well_formed()).select(F.col("lo").alias("stock_lo"), F.col("hi").alias("stock_hi")).distinct()
    first, last = F.greatest("run_lo", "stock_lo"), F.least("run_hi", "stock_hi")
    return (range_overlap_join(claims, stock, "run_lo", "run_hi", "stock_lo", "stock_hi")
            .groupBy("request_id", "stock_lo", "stock_hi")
            .agg(F.sum(last - first + 1).alias("n_serials"), F.min(first).alias("first_serial"),
                 F.max(last).alias("last_serial")))


def request_conflict_clusters(live: DataFrame) -> DataFrame:
    """Connected components of live requests linked by shared serials.

    Ranges in one overlap run are connected through overlaps and ranges of
    different runs never overlap, so requests are linked exactly when they
    meet in a run.  That gives a bipartite graph of requests and runs with
    one edge per range (no pairs of ranges are formed), on which the smallest
    request id is propagated until nothing changes, with pointer jumping so
    long chains settle in logarithmic rounds.  Each round is checkpointed to
    the shared folder.
    """
    lw = live.where(well_formed()).select("request_id", "lo", "hi")
    runs = range_runs(lw, merge_touching=False).select("lo", "run_lo")
    edges = lw.join(runs, "lo").select("request_id", "run_lo").distinct()
    shared = (edges.groupBy("run_lo").agg(F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).select("run_lo"))
    edges = cut_lineage(edges.join(shared, "run_lo", "left_semi"))
    labels = edges.select("request_id").distinct().withColumn("label", F.col("request_id"))
    labels = cut_lineage(labels)
    while True:
        run_label = (edges.join(labels, "request_id").groupBy("run_lo")
                     .agg(F.min("label").alias("run_label")))
        new = (edges.join(run_label, "run_lo").groupBy("request_id")
               .agg(F.min("run_label").alias("new_label")))
        step = labels.join(new, "request_id").select(
            "request_id", F.least("label", "new_label").alias("label"),
            (F.col("new_label") < F.col("label")).alias("__changed"))
        # Pointer jumping: a request may take its label's own label, which is
        # in the same component; long chains then settle in logarithmic rounds.
        hop = labels.select(F.col("request_id").alias("label"), F.col("label").alias("__hop"))
        step = (step.join(hop, "label", "left")
                .select("request_id", F.least("label", F.coalesce("__hop", "label")).alias("label"),
                        (F.col("__changed") | F.coalesce(F.col("__hop") < F.col("label"), F.lit(False)))
                        .alias("__changed")))
        step = cut_lineage(step)
        changed = step.where("__changed").limit(1).count()
        labels = step.drop("__changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("request_id", F.col("label").alias("cluster_id"), "cluster_size")


def sequential_admission(commands: DataFrame, live: DataFrame, order: str = "request_id") -> DataFrame:
    """Admit commands in ``order``; an admitted command's ranges block later ones.

    ``commands`` has ``cmd_id`` (unique, the order key when ``order`` is
    ``cmd_id``), ``request_id``, ``lo``, ``hi`` with one row per range; a
    command without well-formed ranges has one row with NULL bounds.  The initial live
    set blocks every command it overlaps.  Returns
    ``cmd_id, code, blocking_request_id`` where the blocker is the smallest live or accepted
    request overlapping the command when its turn comes.

    The rest are decided in rounds, which equals deciding them one at a time.  A command
    without an undecided earlier rival is accepted.  One with a single such rival is decided the
    opposite way, so chains of them are followed by doubling.  Then all that
    overlap an accepted command are refused.  Rivals come from ``smallest_others``: commands that
    overlap in large groups form no pairs, since no two accepted ones overlap.
    """
    # Equal places in the order go by the command's id.
    cmd = commands.select("cmd_id", F.struct(F.col(order), F.col("cmd_id")).alias("turn"), "request_id", "lo", "hi")
    ranges = kept_ranges(cmd.where(well_formed()).distinct())
    ids = cmd.select("cmd_id", "turn", "request_id").distinct()
    claims = live.where(well_formed()).select("request_id", F.col("lo").alias("l_lo"), F.col("hi").alias("l_hi"))
    held = overlap_summary(ranges, claims, "lo", "hi", "l_lo", "l_hi", blocker=(F.min, F.col("request_id")))
    blocked = ranges.join(held, ["lo", "hi"]).groupBy("turn").agg(F.min("blocker").alias("blocker"))
    state = cut_lineage(ids.join(blocked, "turn", "left"))
    open_turns = cut_lineage(state.where(F.col("blocker").isNull()).select("turn"))
    accepted = None
    while open_turns.limit(1).count():
        left = ranges.join(open_turns, "turn", "left_semi")
        free = cut_lineage(_settled(open_turns, left))
        accepted = free if accepted is None else accepted.unionByName(free)
        met = overlap_summary(left.join(free, "turn", "left_anti"), _as_claims(left.join(free, "turn", "left_semi")),
                              "lo", "hi", "a_lo", "a_hi", turn=(F.min, F.col("a_turn")))
        refused = left.join(met.select("lo", "hi"), ["lo", "hi"], "left_semi").select("turn")
        open_turns = cut_lineage(open_turns.join(refused.unionByName(free), "turn", "left_anti"))
    if accepted is None:
        accepted = open_turns
    winners = _as_claims(ranges.join(accepted, "turn", "left_semi"))
    earlier = (range_overlap_join(ranges.join(accepted, "turn", "left_anti"), winners, "lo", "hi", "a_lo", "a_hi")
               .where(F.col("a_turn") < F.col("turn")).groupBy("turn").agg(F.min("a_rid").alias("earlier")))
    out = (state.join(earlier, "turn", "left").join(accepted.withColumn("ok", F.lit(True)), "turn", "left"))
    code = F.when(F.col("ok"), F.lit(0)).otherwise(F.lit(K.CHANGE_REOPEN_CONFLICT)).cast("int")
    return out.select("cmd_id", "request_id", code.alias("code"),
                      F.when(F.col("ok").isNull(), F.least("blocker", "earlier")).alias("blocking_request_id"))


def _as_claims(ranges: DataFrame) -> DataFrame:
    return ranges.select(F.col("turn").alias("a_turn"), F.col("request_id").alias("a_rid"), F.col("lo").alias("a_lo"),
                         F.col("hi").alias("a_hi"))


def _settled(turns: DataFrame, ranges: DataFrame) -> DataFrame:
    """Turns accepted for certain: those without an earlier rival, and every second one along chains from them.

    ``next`` points at the single earlier rival and ``flip`` says whether the decision is the
    opposite of the one it points at; each step doubles how far the pointers reach.
    """
    rivals = smallest_others(ranges.select(F.col("turn").alias("own"), "lo", "hi"),
                             ranges.select(F.col("turn").alias("id"), F.col("lo").alias("range_lo"), F.col("hi").alias("range_hi")),
                             most=2)
    earlier = (rivals.where(F.col("id") < F.col("own")).groupBy(F.col("own").alias("turn"))
               .agg(F.min("id").alias("one"), F.max("id").alias("other")))
    single = F.col("one") == F.col("other")
    known = turns.join(earlier, "turn", "left").select(
        "turn", F.col("one").isNull().alias("free"), F.when(single, F.col("one")).alias("next"), single.alias("flip"))
    known = cut_lineage(known.na.fill(False, ["flip"]))
    while True:
        ahead = known.select(F.col("turn").alias("next"), F.col("next").alias("beyond"), F.col("flip").alias("again"))
        moved = F.col("beyond").isNotNull()
        step = cut_lineage(known.join(ahead, "next", "left").select(
            "turn", "free", F.coalesce("beyond", "next").alias("next"),
            F.when(moved, F.col("flip") != F.col("again")).otherwise(F.col("flip")).alias("flip"), moved.alias("moved")))
        known = step.drop("moved")
        if not step.where("moved").limit(1).count():
            break
    roots = known.where("free").select(F.col("turn").alias("next"))
    return (known.where("free").select("turn")
            .unionByName(known.join(roots, "next", "left_semi").where(~F.col("flip")).select("turn")))
