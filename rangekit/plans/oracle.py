"""Reference SQL (DuckDB dialect) stating what the jobs in ``jobs`` return.

Each constant computes one job's result directly over the raw tables,
registered as views under their names, with plain inequality joins and
correlated lookups, independent of the binned plans the jobs use.  The tests
run both over the same tables and compare them as multisets.  Parameters are
the jobs' defaults (``jobs.AS_OF`` and friends).
"""

from __future__ import annotations

# Shared building blocks -----------------------------------------------------

_PARSE = """
toks AS (
  SELECT submission_id, session_id, seq,
         list_filter(string_split(replace(range_list, ' ', ''), ';'), lambda x: x <> '') AS tl
  FROM range_submissions),
tok AS (
  SELECT submission_id, session_id, seq, unnest(tl) AS tok, unnest(range(1, len(tl) + 1)) AS pos
  FROM toks),
pieces AS (
  SELECT submission_id, session_id, seq, pos, list_filter(string_split(tok, '-'), lambda x: x <> '') AS pc FROM tok),
bounds AS (
  SELECT submission_id, session_id, seq, pos, coalesce(pc[1], '0') AS lo_t, coalesce(pc[2], pc[1], '0') AS hi_t
  FROM pieces),
nums AS (
  SELECT submission_id, session_id, seq, pos,
         CASE WHEN regexp_full_match(lo_t, '[0-9]+') THEN TRY_CAST(lo_t AS BIGINT) END AS lo_n,
         CASE WHEN regexp_full_match(hi_t, '[0-9]+') THEN TRY_CAST(hi_t AS BIGINT) END AS hi_n
  FROM bounds),
parsed AS (
  SELECT submission_id, session_id, seq, CAST(pos AS INTEGER) AS pos,
         CASE WHEN lo_n IS NOT NULL AND hi_n IS NOT NULL THEN lo_n END AS lo,
         CASE WHEN lo_n IS NOT NULL AND hi_n IS NOT NULL THEN hi_n END AS hi,
         CAST(CASE WHEN lo_n IS NULL OR hi_n IS NULL THEN 20991
                   WHEN lo_n = 0 OR lo_n > hi_n THEN 20003 ELSE 0 END AS INTEGER) AS code
  FROM nums
  UNION ALL
  SELECT submission_id, session_id, seq, CAST(0 AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         CAST(20002 AS INTEGER)
  FROM toks WHERE tl IS NULL OR len(tl) = 0)
"""

_DEFECTS = """
hist AS (SELECT DISTINCT card_id, version, status, start_ts, end_ts, user_id FROM card_history),
std AS (
  SELECT c.card_id, c.serial, c.version, h.start_ts, h.end_ts, p.start_ts AS sold_start_ts, c.user_id
  FROM cards c
  JOIN hist h ON h.card_id = c.card_id AND h.version = c.version AND h.status = 10
  JOIN hist p ON p.card_id = c.card_id AND p.version = c.version - 1 AND p.status = 5
  WHERE c.status = 10),
defects AS (
  SELECT card_id, serial, start_ts AS defect_ts, sold_start_ts AS sold_ts, user_id
  FROM std WHERE serial NOT IN (SELECT serial FROM fraud_cards))
"""

_LIVE = """
live AS (
  SELECT r.request_id, r.lo, r.hi, r.face_value
  FROM request_ranges r JOIN requests q ON q.request_id = r.request_id
  WHERE q.status <> 400 AND r.lo <= r.hi)
"""

_SERIALS = """
serials AS (SELECT DISTINCT s.serial FROM request_ranges r, LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) s
            WHERE r.lo <= r.hi)
"""

_UNIQUE_CARDS = """
one_card AS (
  SELECT serial, min(card_id) AS card_id, min(status) AS status, min(batch_id) AS batch_id,
         min(balance) AS balance, min(pin) AS pin
  FROM cards GROUP BY serial HAVING count(*) = 1)
"""

_TOTALS = """
totals AS (
  SELECT q.request_id, coalesce(sum(r.hi - r.lo + 1), 0) AS n_cards,
         coalesce(sum((r.hi - r.lo + 1) * r.face_value), 0) AS amount
  FROM requests q LEFT JOIN request_ranges r ON r.request_id = q.request_id
  GROUP BY q.request_id)
"""

_FIRST = """
first_row AS (
  SELECT request_id, arg_min(ts, history_id) AS created_ts, arg_min(user_id, history_id) AS creator_id,
         arg_min(status, history_id) AS first_status, arg_max(status, history_id) AS last_status
  FROM request_history GROUP BY request_id)
"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip() for p in parts) + "\n"


# Parsing ---------------------------------------------------------------------

PARSE_RANGE_LISTS_SQL = _with(_PARSE) + "SELECT submission_id, pos, lo, hi, code FROM parsed"

NORMALIZE_RANGES_SQL = _with(_PARSE, """
cands AS (
  SELECT submission_id, pos, lo, hi FROM parsed WHERE code IN (0, 20003)
  UNION ALL
  SELECT submission_id, 0, lo, CAST(NULL AS BIGINT) FROM parsed WHERE code IN (0, 20003) AND pos = 1),
filled AS (
  SELECT submission_id, pos,
         coalesce(lo, CASE WHEN hi IS NULL OR hi = 0 THEN lo ELSE hi END) AS lo,
         CASE WHEN hi IS NULL OR hi = 0 THEN lo ELSE hi END AS hi0
  FROM cands)
""") + """
SELECT submission_id, pos, lo, coalesce(hi0, lo) AS hi, coalesce(hi0, lo) - lo + 1 AS size,
       lpad(CAST(lo AS VARCHAR), 10, '0') || ' - ' || lpad(CAST(coalesce(hi0, lo) AS VARCHAR), 10, '0') AS label,
       CAST(CASE WHEN coalesce(hi0, lo) < lo THEN 10002 WHEN coalesce(hi0, lo) - lo + 1 > 10000 THEN 10003
                 ELSE 0 END AS INTEGER) AS code
FROM filled"""

# Range check -------------------------------------------------------------------

_CHECK = _with(_PARSE, _DEFECTS, """
cands AS (SELECT submission_id, pos, lo, hi, hi - lo + 1 AS size FROM parsed WHERE code IN (0, 20003)),
v AS (SELECT serial, status, batch_id FROM cards WHERE serial NOT IN (SELECT serial FROM fraud_cards)),
scan AS (SELECT DISTINCT lo, hi FROM cands WHERE lo <= hi AND hi - lo + 1 <= 10000),
vagg AS (
  SELECT k.lo, k.hi, count(v.serial) AS v_n, count(*) FILTER (WHERE v.status = 5) AS v_sold,
         min(v.status) AS smin, max(v.status) AS smax, min(v.batch_id) AS vbmin, max(v.batch_id) AS vbmax
  FROM scan k LEFT JOIN v ON v.serial BETWEEN k.lo AND k.hi GROUP BY k.lo, k.hi),
wagg AS (
  SELECT k.lo, k.hi, count(f.serial) AS w_n, min(f.batch_id) AS wbmin, max(f.batch_id) AS wbmax
  FROM scan k LEFT JOIN fraud_cards f ON f.serial BETWEEN k.lo AND k.hi GROUP BY k.lo, k.hi),
dagg AS (
  SELECT k.lo, k.hi, count(d.serial) AS d_n
  FROM scan k LEFT JOIN defects d ON d.serial BETWEEN k.lo AND k.hi GROUP BY k.lo, k.hi),
""" + _LIVE.strip() + """,
prof AS (
  SELECT k.lo, k.hi, v_n, v_sold, smin, smax, vbmin, vbmax, w_n, wbmin, wbmax, d_n,
         EXISTS (SELECT 1 FROM batches b WHERE b.batch_id = vbmin) AS min_known,
         EXISTS (SELECT 1 FROM batches b WHERE b.batch_id = vbmax) AS max_known,
         CASE WHEN v_n > 0 THEN vbmax ELSE wbmin END AS pbatch,
         EXISTS (SELECT 1 FROM live l WHERE l.lo <= k.hi AND k.lo <= l.hi) AS claimed
  FROM scan k JOIN vagg USING (lo, hi) JOIN wagg USING (lo, hi) JOIN dagg USING (lo, hi)),
priced AS (
  SELECT p.*, EXISTS (SELECT 1 FROM batches b WHERE b.batch_id = p.pbatch) AS price_known,
         (SELECT b.price FROM batches b WHERE b.batch_id = p.pbatch) AS price
  FROM prof p),
verdict AS (
  SELECT c.submission_id, c.pos, c.lo, c.hi, c.size, p.v_n, p.w_n, p.price,
    CAST(CASE
      WHEN c.hi < c.lo THEN 10002
      WHEN c.size > 10000 THEN 10003
      WHEN p.v_n + p.w_n < 1 THEN 10001
      WHEN p.v_n + p.w_n <> c.size THEN 10012
      WHEN NOT coalesce(p.smin = 5 AND p.smax = 5, false) AND p.v_sold + p.w_n + p.d_n <> c.size THEN 10006
      WHEN p.v_n > 0 AND (NOT p.min_known OR NOT p.max_known) THEN 10007
      WHEN p.v_n > 0 AND p.vbmax <> p.vbmin THEN 10081
      WHEN p.w_n > 0 AND p.wbmax <> p.wbmin THEN 10082
      WHEN p.v_n > 0 AND p.w_n > 0 AND p.vbmin <> p.wbmax THEN 10083
      WHEN NOT p.price_known THEN 10991
      WHEN p.price IS NULL OR p.price <= 0 THEN 10091
      WHEN p.claimed THEN 10101
      ELSE 0 END AS INTEGER) AS code
  FROM cands c LEFT JOIN priced p ON p.lo = c.lo AND p.hi = c.hi)
""")

CHECK_RANGES_SQL = _CHECK + """
SELECT submission_id, pos, lo, hi, size, code,
       CAST(CASE WHEN code = 0 THEN CASE WHEN w_n = 0 THEN 400 WHEN v_n = 0 THEN 410 ELSE 420 END END AS INTEGER)
         AS action,
       CASE WHEN code NOT IN (10002, 10003) THEN v_n + w_n END AS n_cards,
       CASE WHEN code = 0 THEN size * price END AS amount
FROM verdict"""

AUDIT_EVENTS_SQL = _CHECK + """,
v2 AS (
  SELECT v.*, CAST(CASE WHEN code = 0 THEN CASE WHEN w_n = 0 THEN 400 WHEN v_n = 0 THEN 410 ELSE 420 END END
                   AS INTEGER) AS action, s.session_id AS session
  FROM verdict v JOIN range_submissions s USING (submission_id))
SELECT submission_id, pos, CAST(NULL AS BIGINT) AS user_id, CAST(300 AS INTEGER) AS action, session,
       CAST(0 AS INTEGER) AS code, 'range ' || CAST(lo AS VARCHAR) || ' - ' || CAST(hi AS VARCHAR) AS note
FROM v2
UNION ALL
SELECT submission_id, pos, CAST(NULL AS BIGINT),
       CAST(CASE WHEN code = 0 THEN action WHEN code = 10006 THEN 651 ELSE 1001 END AS INTEGER), session, code,
       'range ' || CAST(lo AS VARCHAR) || ' - ' || CAST(hi AS VARCHAR) || ': code ' || CAST(code AS VARCHAR)
FROM v2"""

# Card lookups ------------------------------------------------------------------

RESOLVE_CARD_SERIALS_SQL = _with(_SERIALS, _UNIQUE_CARDS) + """
SELECT s.serial, CASE WHEN o.serial IS NULL THEN 0 ELSE o.card_id END AS card_id,
       CASE WHEN o.serial IS NULL THEN 0 ELSE o.status END AS status
FROM serials s LEFT JOIN one_card o ON o.serial = s.serial"""

CARD_FACE_VALUES_SQL = _with(_SERIALS, _UNIQUE_CARDS) + """
SELECT s.serial,
       coalesce(nullif(o.balance, 0), nullif(b.price, 0),
                CASE WHEN f.serial IS NULL THEN -1 ELSE coalesce(f.price, 0) END) AS face_value
FROM serials s LEFT JOIN one_card o ON o.serial = s.serial
LEFT JOIN batches b ON b.batch_id = o.batch_id
LEFT JOIN fraud_cards f ON f.serial = s.serial"""

CARD_PINS_SQL = _with(_UNIQUE_CARDS) + """
SELECT a.serial, coalesce(o.pin, '0') AS pin
FROM (SELECT DISTINCT serial FROM activation_cards) a LEFT JOIN one_card o ON o.serial = a.serial"""

SOLD_THEN_DEFECTIVE_SQL = _with(_DEFECTS) + "SELECT * FROM std"

REFRESH_REFUNDABLE_DEFECTS_SQL = _with(_DEFECTS) + "SELECT * FROM defects"

# Per-range profiles -------------------------------------------------------------

RANGE_FRAUD_COUNTS_SQL = """
WITH c AS (
  SELECT r.request_id, r.lo, r.hi,
         (SELECT count(*) FROM fraud_cards f WHERE f.serial BETWEEN r.lo AND r.hi) AS n_fraud
  FROM request_ranges r)
SELECT request_id, lo, hi, n_fraud,
       CASE WHEN n_fraud > 0 THEN 'fraud-listed cards: ' || CAST(n_fraud AS VARCHAR) END AS note
FROM c"""

RANGE_WAREHOUSE_FLAGS_SQL = """
WITH c AS (
  SELECT r.request_id, r.lo, r.hi,
         CASE WHEN r.lo <= r.hi THEN (SELECT count(*) FROM warehouse_ranges w
                                      WHERE w.lo <= w.hi AND w.lo <= r.hi AND r.lo <= w.hi) ELSE 0 END AS n_warehouse
  FROM request_ranges r)
SELECT request_id, lo, hi, n_warehouse, n_warehouse > 0 AS flag FROM c"""

RANGE_STATUS_MIX_SQL = _with(_DEFECTS, """
c AS (
  SELECT r.request_id, r.lo, r.hi,
    (SELECT count(*) FROM cards x WHERE x.status = 5 AND x.serial BETWEEN r.lo AND r.hi
       AND x.serial NOT IN (SELECT serial FROM fraud_cards)) AS n_sold,
    (SELECT count(*) FROM fraud_cards f WHERE f.serial BETWEEN r.lo AND r.hi) AS n_fraud,
    (SELECT count(*) FROM defects d WHERE d.serial BETWEEN r.lo AND r.hi) AS n_defective
  FROM request_ranges r WHERE r.lo <= r.hi)
""") + """
SELECT request_id, lo, hi, n_sold, n_fraud, n_defective,
  CASE WHEN n_sold + n_fraud + n_defective = hi - lo + 1 THEN
    concat_ws('+', CASE WHEN n_sold > 0 THEN 'SOLD' END, CASE WHEN n_fraud > 0 THEN 'FRAUD' END,
              CASE WHEN n_defective > 0 THEN 'DEFECTIVE' END) END AS mix
FROM c"""

RANGE_DEFECT_ELIGIBILITY_SQL = _with(_DEFECTS, """
ok_defect AS (SELECT card_id FROM std WHERE start_ts >= TIMESTAMP '2018-07-05 00:00:00' AND user_id = 1058),
v AS (SELECT x.serial, (x.status = 5 OR x.card_id IN (SELECT card_id FROM ok_defect)) AS ok
      FROM cards x WHERE x.serial NOT IN (SELECT serial FROM fraud_cards)),
c AS (
  SELECT r.request_id, r.lo, r.hi,
    (SELECT count(*) FROM v WHERE v.serial BETWEEN r.lo AND r.hi) AS n_cards,
    (SELECT count(*) FROM v WHERE v.serial BETWEEN r.lo AND r.hi AND v.ok) AS n_ok
  FROM request_ranges r WHERE r.lo <= r.hi)
""") + "SELECT request_id, lo, hi, n_cards, n_ok, n_cards > 0 AND n_ok = n_cards AS eligible FROM c"

RANGE_CARD_LISTING_SQL = """
WITH r AS (SELECT DISTINCT request_id, lo, hi FROM request_ranges WHERE lo <= hi)
SELECT DISTINCT * FROM (
  SELECT r.request_id, r.lo, r.hi, x.serial, x.status, CAST(NULL AS VARCHAR) AS status_name,
         coalesce(x.balance, 0) AS value, false AS fraud
  FROM r JOIN cards x ON x.serial BETWEEN r.lo AND r.hi
  WHERE x.serial NOT IN (SELECT serial FROM fraud_cards)
  UNION ALL
  SELECT r.request_id, r.lo, r.hi, f.serial, CAST(NULL AS BIGINT), f.status_name, f.price, true
  FROM r JOIN fraud_cards f ON f.serial BETWEEN r.lo AND r.hi)"""

# Interval operators -------------------------------------------------------------------

RANGE_OVERLAP_PAIRS_SQL = """
SELECT r.request_id, r.lo, r.hi, w.lo AS w_lo, w.hi AS w_hi, least(r.hi, w.hi) - greatest(r.lo, w.lo) + 1 AS overlap
FROM request_ranges r JOIN warehouse_ranges w
  ON r.lo <= r.hi AND w.lo <= w.hi AND r.lo <= w.hi AND w.lo <= r.hi"""

RANGE_CONTAINMENT_PAIRS_SQL = """
SELECT r.request_id, r.lo, r.hi, w.lo AS w_lo, w.hi AS w_hi
FROM request_ranges r JOIN warehouse_ranges w
  ON r.lo <= r.hi AND w.lo <= w.hi AND w.lo <= r.lo AND r.hi <= w.hi"""

CARDS_IN_REQUEST_RANGES_SQL = """
SELECT c.card_id, c.serial, c.status, r.request_id, r.lo, r.hi
FROM cards c JOIN request_ranges r ON r.lo <= r.hi AND c.serial BETWEEN r.lo AND r.hi"""

EXPAND_REQUEST_RANGES_SQL = """
SELECT r.request_id, r.lo, r.hi, s.serial, r.face_value
FROM request_ranges r, LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) s WHERE r.lo <= r.hi"""

WAREHOUSE_GAPS_SQL = """
WITH u AS (SELECT min(serial) AS ulo, max(serial) AS uhi FROM cards),
s AS (SELECT unnest(range(u.ulo, u.uhi + 1)) AS serial FROM u),
free AS (SELECT serial FROM s WHERE NOT EXISTS (
  SELECT 1 FROM warehouse_ranges w WHERE w.lo <= w.hi AND s.serial BETWEEN w.lo AND w.hi)),
g AS (SELECT serial, serial - row_number() OVER (ORDER BY serial) AS grp FROM free)
SELECT min(serial) AS gap_lo, max(serial) AS gap_hi FROM g GROUP BY grp"""

ACTIVE_REQUEST_RANGES_SQL = """
SELECT r.request_id, r.lo, r.hi, r.face_value, q.status
FROM request_ranges r JOIN requests q ON q.request_id = r.request_id WHERE q.status <> 400"""

CANDIDATE_RANGE_CONFLICTS_SQL = _with(_PARSE, _LIVE, """
cands AS (SELECT submission_id, pos, lo, hi FROM parsed WHERE code = 0),
hits AS (SELECT c.submission_id, c.pos, l.request_id, l.lo, l.hi
         FROM cands c JOIN live l ON l.lo <= c.hi AND c.lo <= l.hi),
agg AS (SELECT submission_id, pos, count(*) AS n, min((request_id, lo, hi)) AS m FROM hits GROUP BY 1, 2)
""") + """
SELECT c.submission_id, c.pos, coalesce(a.n, 0) AS n_conflicts, a.m[1] AS conflict_request_id,
       a.m[2] AS conflict_lo, a.m[3] AS conflict_hi
FROM cands c LEFT JOIN agg a USING (submission_id, pos)"""

REQUEST_OVERLAP_CODES_SQL = _with(_LIVE, """
lr AS (SELECT request_id, lo, hi, row_number() OVER () AS rid FROM live),
pairs AS (
  SELECT a.request_id, CASE WHEN a.request_id = b.request_id THEN 1 ELSE 2 END AS kind,
         (a.lo, a.hi, b.request_id, b.lo, b.hi) AS w
  FROM lr a JOIN lr b ON a.rid <> b.rid AND a.lo <= b.hi AND b.lo <= a.hi),
best AS (
  SELECT request_id, max(kind) AS code FROM pairs GROUP BY request_id),
wit AS (
  SELECT p.request_id, b.code, min(p.w) AS w FROM pairs p JOIN best b ON b.request_id = p.request_id AND p.kind = b.code
  GROUP BY p.request_id, b.code)
""") + """
SELECT q.request_id, CAST(coalesce(w.code, 0) AS INTEGER) AS code, w.w[1] AS lo, w.w[2] AS hi,
       w.w[3] AS other_request_id, w.w[4] AS other_lo, w.w[5] AS other_hi
FROM requests q LEFT JOIN wit w ON w.request_id = q.request_id WHERE q.status <> 400"""

REOPEN_CONFLICTS_SQL = """
WITH rr AS (SELECT r.request_id, r.lo, r.hi, q.status FROM request_ranges r JOIN requests q USING (request_id)
            WHERE r.lo <= r.hi),
hits AS (SELECT c.request_id, (l.request_id, l.lo, l.hi) AS b
         FROM rr c JOIN rr l ON c.status = 400 AND l.status <> 400 AND l.lo <= c.hi AND c.lo <= l.hi),
m AS (SELECT request_id, min(b) AS b FROM hits GROUP BY request_id)
SELECT request_id, b[1] AS blocking_request_id, b[2] AS blocking_lo, b[3] AS blocking_hi FROM m"""

MAXIMAL_SESSION_RANGES_SQL = _with(_PARSE, """
d AS (SELECT session_id, seq, pos, lo, hi FROM parsed WHERE code = 0)
""") + """
SELECT a.session_id, a.seq, a.pos, a.lo, a.hi FROM d a
WHERE NOT EXISTS (
  SELECT 1 FROM d b WHERE b.session_id = a.session_id AND NOT (b.seq = a.seq AND b.pos = a.pos)
    AND ((b.lo <= a.lo AND a.hi <= b.hi AND NOT (b.lo = a.lo AND b.hi = a.hi))
         OR (b.lo = a.lo AND b.hi = a.hi AND (b.seq > a.seq OR (b.seq = a.seq AND b.pos > a.pos)))))"""

RECONCILE_SUBMITTED_RANGES_SQL = _with(_PARSE, """
st AS (SELECT submission_id, lo, hi, count(*) AS sn FROM parsed WHERE code = 0 GROUP BY 1, 2, 3),
sv AS (SELECT request_id, lo, hi, count(*) AS vn FROM request_ranges GROUP BY 1, 2, 3),
nd AS (SELECT submission_id, count(*) AS nd FROM st GROUP BY 1),
hits AS (SELECT st.submission_id, sv.request_id, count(*) AS h FROM st JOIN sv USING (lo, hi) GROUP BY 1, 2),
pairs AS (SELECT h.submission_id, min(h.request_id) AS request_id FROM hits h JOIN nd USING (submission_id)
          WHERE h.h = nd.nd GROUP BY 1),
ns AS (SELECT submission_id, sum(sn) AS n_staged FROM st GROUP BY 1),
nv AS (SELECT request_id, sum(vn) AS n_saved FROM sv GROUP BY 1),
nm AS (SELECT p.submission_id, sum(least(st.sn, sv.vn)) AS n_matched
       FROM pairs p JOIN st USING (submission_id) JOIN sv ON sv.request_id = p.request_id AND sv.lo = st.lo
         AND sv.hi = st.hi GROUP BY 1)
""") + """
SELECT p.submission_id, p.request_id, CAST(ns.n_staged AS BIGINT) AS n_staged, CAST(nv.n_saved AS BIGINT) AS n_saved,
       CAST(coalesce(nm.n_matched, 0) AS BIGINT) AS n_matched,
       CAST(CASE WHEN ns.n_staged = nv.n_saved AND nv.n_saved = coalesce(nm.n_matched, 0)
                  AND coalesce(nm.n_matched, 0) > 0 THEN 0 ELSE 82002 END AS INTEGER) AS code
FROM pairs p JOIN ns USING (submission_id) JOIN nv USING (request_id) LEFT JOIN nm USING (submission_id)"""

CLAIMED_COVERAGE_SQL = _with(_LIVE, """
o AS (SELECT request_id, lo, hi, max(hi) OVER (ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        AS prev FROM live),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR lo > prev + 1 THEN 1 ELSE 0 END) OVER (ORDER BY lo, hi) AS grp FROM o)
""") + """
SELECT min(lo) AS run_lo, max(hi) AS run_hi, count(*) AS n_ranges, count(DISTINCT request_id) AS n_requests
FROM s GROUP BY grp"""

DOUBLE_CLAIMED_SERIALS_SQL = _with(_LIVE, """
s AS (SELECT DISTINCT l.request_id, x.serial FROM live l, LATERAL (SELECT unnest(range(l.lo, l.hi + 1)) AS serial) x)
""") + """
SELECT serial, count(*) AS n_requests, min(request_id) AS first_request_id, max(request_id) AS last_request_id
FROM s GROUP BY serial HAVING count(*) >= 2"""

# Warehouse ------------------------------------------------------------------------

WAREHOUSE_STATUS_MISMATCH_SQL = """
SELECT w.lo, w.hi, w.loaded_ts, w.hi - w.lo + 1 AS size,
       (SELECT count(*) FROM cards c WHERE c.serial BETWEEN w.lo AND w.hi) AS n_cards,
       (SELECT count(*) FROM cards c WHERE c.serial BETWEEN w.lo AND w.hi AND c.status <> 1) AS n_other,
       (SELECT count(*) FROM cards c WHERE c.serial BETWEEN w.lo AND w.hi AND c.status <> 1) > 0 AS alert
FROM warehouse_ranges w"""

WAREHOUSE_STATUS_AUDIT_SQL = """
WITH n AS (SELECT lo, hi, loaded_ts, row_number() OVER (ORDER BY lo, hi, loaded_ts) AS range_no FROM warehouse_ranges)
SELECT n.range_no, n.lo, n.hi, c.status, count(*) AS n_cards
FROM n JOIN cards c ON c.serial BETWEEN n.lo AND n.hi
GROUP BY n.range_no, n.lo, n.hi, c.status"""

STOCK_OUTSIDE_WAREHOUSE_SQL = """
SELECT batch_id, count(*) AS n_cards, min(serial) AS min_serial, max(serial) AS max_serial
FROM cards c WHERE c.status = 1 AND NOT EXISTS (
  SELECT 1 FROM warehouse_ranges w WHERE w.lo <= w.hi AND c.serial BETWEEN w.lo AND w.hi)
GROUP BY batch_id"""

# Reports ---------------------------------------------------------------------------

REQUEST_DENOMINATIONS_SQL = """
SELECT request_id, face_value, sum(hi - lo + 1) AS n_cards FROM request_ranges GROUP BY request_id, face_value"""

REQUEST_TOTALS_SQL = _with(_TOTALS) + "SELECT request_id, n_cards, amount FROM totals"

REQUEST_FIRST_LAST_SQL = """
SELECT request_id, arg_min(user_id, history_id) AS first_user_id, arg_min(status, history_id) AS first_status,
       arg_min(ts, history_id) AS first_ts, arg_max(user_id, history_id) AS last_user_id,
       arg_max(status, history_id) AS last_status, arg_max(ts, history_id) AS last_ts
FROM request_history GROUP BY request_id
HAVING arg_min(user_id, history_id) NOT IN (1001, 1002, 1003)"""

REQUEST_ORIGIN_SQL = _with(_FIRST) + """
SELECT q.request_id, q.customer_id, q.bank_id, q.status, q.payment_type, f.created_ts, f.creator_id
FROM requests q JOIN first_row f USING (request_id)"""

CARD_REPORT_BASE_SQL = _with(_TOTALS, """
fl AS (
  SELECT request_id, arg_min(status, history_id) AS first_status, arg_min(ts, history_id) AS first_ts,
         arg_min(user_id, history_id) AS first_user_id, arg_max(status, history_id) AS last_status
  FROM request_history GROUP BY request_id HAVING arg_min(user_id, history_id) NOT IN (1001, 1002, 1003))
""") + """
SELECT r.request_id, s.serial, r.lo, r.hi, r.face_value, fl.first_status, fl.first_ts, fl.first_user_id,
       fl.last_status, t.n_cards, t.amount
FROM request_ranges r, LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) s
JOIN fl ON fl.request_id = r.request_id JOIN totals t ON t.request_id = r.request_id
WHERE r.lo <= r.hi"""

PERIOD_DRILLDOWN_REPORT_SQL = _with(_FIRST, """
kept AS (SELECT q.request_id, f.created_ts, f.creator_id, f.first_status, f.last_status
         FROM requests q JOIN first_row f USING (request_id)
         WHERE CAST(f.created_ts AS DATE) BETWEEN DATE '2018-01-01' AND DATE '2023-12-31'),
rr AS (SELECT r.* FROM request_ranges r WHERE r.request_id IN (SELECT request_id FROM kept)),
per AS (SELECT request_id, sum(hi - lo + 1) AS n_cards, sum((hi - lo + 1) * face_value) AS amount
        FROM rr GROUP BY request_id)
""") + """
SELECT CAST(1 AS INTEGER) AS lvl, CAST(NULL AS BIGINT) AS request_id, CAST(NULL AS BIGINT) AS face_value,
       CAST(NULL AS BIGINT) AS lo, CAST(NULL AS BIGINT) AS hi, CAST(NULL AS BIGINT) AS serial,
       CASE WHEN count(*) > 0 THEN count(*) END AS count, sum(p.amount) AS amount,
       '2018/01/01 - 2023/12/31' AS info
FROM kept k LEFT JOIN per p USING (request_id)
UNION ALL
SELECT 2, k.request_id, NULL, NULL, NULL, NULL, coalesce(p.n_cards, 0), coalesce(p.amount, 0),
       concat_ws(' | ', CAST(k.request_id AS VARCHAR), CAST(k.first_status AS VARCHAR),
                 strftime(k.created_ts, '%Y/%m/%d'), CAST(k.creator_id AS VARCHAR), CAST(k.last_status AS VARCHAR))
FROM kept k LEFT JOIN per p USING (request_id)
UNION ALL
SELECT 3, request_id, face_value, lo, hi, NULL, hi - lo + 1, (hi - lo + 1) * face_value,
       lpad(CAST(lo AS VARCHAR), 10, '0') || ' - ' || lpad(CAST(hi AS VARCHAR), 10, '0')
FROM (SELECT DISTINCT request_id, lo, hi, face_value FROM rr)
UNION ALL
SELECT 4, request_id, face_value, NULL, NULL, serial, 1, face_value, lpad(CAST(serial AS VARCHAR), 10, '0')
FROM (SELECT DISTINCT r.request_id, r.face_value, s.serial
      FROM rr r, LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) s WHERE r.lo <= r.hi)"""

REQUEST_LISTING_SQL = _with(_FIRST, _TOTALS) + """
SELECT q.request_id, q.status, f.creator_id, strftime(f.created_ts, '%d.%m.%Y %H:%M') AS created_minute,
       q.customer_id, q.bank_id, q.bank_account, q.person_account, q.payment_type, t.n_cards, t.amount
FROM requests q JOIN first_row f USING (request_id) JOIN totals t USING (request_id)"""

REQUEST_RANGE_LISTING_SQL = """
SELECT r.request_id, lpad(CAST(r.lo AS VARCHAR), 10, '0') AS lo_text, lpad(CAST(r.hi AS VARCHAR), 10, '0') AS hi_text,
       r.face_value, r.hi - r.lo + 1 AS n_cards, (r.hi - r.lo + 1) * r.face_value AS amount,
       (SELECT count(*) FROM fraud_cards f WHERE f.serial BETWEEN r.lo AND r.hi) AS n_fraud
FROM request_ranges r"""

REQUEST_HISTORY_LISTING_SQL = _with(_TOTALS) + """
SELECT h.history_id, h.request_id, h.user_id, strftime(h.ts, '%d.%m.%Y %H:%M:%S') AS ts_text, h.status, h.bank_id,
       h.payment_type, q.customer_id, t.amount
FROM request_history h JOIN requests q ON q.request_id = h.request_id JOIN totals t ON t.request_id = h.request_id"""

DAILY_REFUND_VOLUME_SQL = _with(_FIRST, _TOTALS) + """
SELECT CAST(f.created_ts AS DATE) AS created_date, count(*) AS n_requests,
       count(*) FILTER (WHERE q.status = 400) AS n_cancelled, sum(t.n_cards) AS n_cards, sum(t.amount) AS amount
FROM requests q JOIN first_row f USING (request_id) JOIN totals t USING (request_id)
GROUP BY 1"""

CUSTOMER_REFUND_TOTALS_SQL = _with(_TOTALS) + """
SELECT q.customer_id, count(*) AS n_requests, count(*) FILTER (WHERE q.status <> 400) AS n_live,
       sum(t.n_cards) AS n_cards, sum(t.amount) AS amount
FROM requests q JOIN totals t USING (request_id) GROUP BY q.customer_id"""

MONTHLY_WRITE_OFF_MONEY_SQL = """
WITH c AS (SELECT request_id, arg_max(ts, history_id) AS ts FROM request_history WHERE status = 300 GROUP BY 1),
m AS (SELECT request_id, sum(hi - lo + 1) AS n_cards, sum((hi - lo + 1) * face_value) AS amount
      FROM request_ranges GROUP BY 1)
SELECT CAST(date_trunc('month', c.ts) AS DATE) AS month, count(*) AS n_requests,
       sum(coalesce(m.n_cards, 0)) AS n_cards, sum(coalesce(m.amount, 0)) AS amount
FROM c LEFT JOIN m USING (request_id) GROUP BY 1"""

REQUEST_STATUS_DURATIONS_SQL = """
WITH h AS (SELECT DISTINCT request_id, history_id, status, ts FROM request_history),
n AS (SELECT status, ts, lead(ts) OVER (PARTITION BY request_id ORDER BY history_id) AS nts FROM h),
d AS (SELECT status, CAST(trunc((epoch_us(nts) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS sec
      FROM n WHERE nts IS NOT NULL)
SELECT status, count(*) AS n_intervals, sum(sec) AS total_seconds, max(sec) AS max_seconds FROM d GROUP BY status"""

CARD_STATUS_TRANSITIONS_SQL = """
WITH h AS (SELECT DISTINCT card_id, version, status FROM card_history),
n AS (SELECT card_id, status, lead(status) OVER (PARTITION BY card_id ORDER BY version) AS nxt,
             lead(version) OVER (PARTITION BY card_id ORDER BY version) AS nv FROM h)
SELECT status AS from_status, nxt AS to_status, count(*) AS n_transitions, count(DISTINCT card_id) AS n_cards
FROM n WHERE nv IS NOT NULL GROUP BY 1, 2"""

BATCH_REFUND_EXPOSURE_SQL = _with(_LIVE, _UNIQUE_CARDS, """
s AS (SELECT l.request_id, x.serial, l.face_value FROM live l,
      LATERAL (SELECT unnest(range(l.lo, l.hi + 1)) AS serial) x)
""") + """
SELECT o.batch_id, count(*) AS n_serials, sum(s.face_value) AS amount,
       count(*) FILTER (WHERE s.serial IN (SELECT serial FROM fraud_cards)) AS n_fraud
FROM s LEFT JOIN one_card o ON o.serial = s.serial GROUP BY o.batch_id"""

FRAUD_IN_REFUNDS_SQL = _with(_LIVE, """
s AS (SELECT DISTINCT l.request_id, x.serial FROM live l, LATERAL (SELECT unnest(range(l.lo, l.hi + 1)) AS serial) x)
""") + """
SELECT request_id, count(*) AS n_serials, count(*) FILTER (WHERE serial IN (SELECT serial FROM fraud_cards)) AS n_fraud,
       CAST(count(*) FILTER (WHERE serial IN (SELECT serial FROM fraud_cards)) AS DOUBLE) / count(*) AS fraud_share
FROM s GROUP BY request_id"""

UNCLAIMED_REFUNDABLE_DEFECTS_SQL = _with(_DEFECTS, _LIVE) + """
SELECT d.card_id, d.serial, d.defect_ts FROM defects d
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE d.serial BETWEEN l.lo AND l.hi)"""

FACE_VALUE_DISAGREEMENTS_SQL = """
WITH b AS (SELECT batch_id, price FROM batches WHERE price IS NOT NULL),
c AS (SELECT b.batch_id, b.price,
        (SELECT count(*) FROM cards x WHERE x.batch_id = b.batch_id AND x.balance IS NOT NULL AND x.balance <> 0
           AND x.balance <> b.price) AS n_card_mismatch,
        (SELECT count(*) FROM fraud_cards f WHERE f.batch_id = b.batch_id AND f.price IS NOT NULL
           AND f.price <> b.price) AS n_fraud_mismatch
      FROM b)
SELECT * FROM c WHERE n_card_mismatch > 0 OR n_fraud_mismatch > 0"""

# Workflow ----------------------------------------------------------------------------

APPEND_REQUEST_HISTORY_SQL = """
WITH last AS (SELECT request_id, max(history_id) AS hid, arg_max(user_id, history_id) AS uid
              FROM request_history GROUP BY 1)
SELECT history_id, request_id, user_id, ts, bank_id, bank_account, person_account, status, payment_type
FROM request_history
UNION ALL
SELECT coalesce(l.hid, 0) + 1, q.request_id, l.uid, TIMESTAMP '2024-02-01 00:00:00', q.bank_id, q.bank_account,
       q.person_account, q.status, q.payment_type
FROM requests q LEFT JOIN last l USING (request_id)"""

WRITE_OFF_COMMITTED_CARDS_SQL = _with(_UNIQUE_CARDS, """
cmd AS (SELECT request_id FROM requests WHERE status = 300),
s AS (SELECT r.request_id, x.serial FROM request_ranges r JOIN cmd USING (request_id),
      LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) x WHERE r.lo <= r.hi),
agg AS (SELECT s.request_id, count(*) AS total, count(*) FILTER (WHERE o.status = 10) AS already,
               count(o.serial) AS on_target
        FROM s LEFT JOIN one_card o ON o.serial = s.serial GROUP BY 1)
""") + """
SELECT c.request_id, coalesce(a.total, 0) AS total, coalesce(a.already, 0) AS already,
       coalesce(a.on_target, 0) AS on_target,
       CAST(CASE WHEN coalesce(a.total, 0) = 0 THEN 50901 WHEN coalesce(a.on_target, 0) < a.total THEN 50915 ELSE 0 END
            AS INTEGER) AS code
FROM cmd c LEFT JOIN agg a USING (request_id)"""

UPSERT_CARD_LEDGER_SQL = _with(_UNIQUE_CARDS, """
s AS (SELECT DISTINCT r.request_id, x.serial FROM request_ranges r JOIN requests q USING (request_id),
      LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) x WHERE r.lo <= r.hi),
u AS (SELECT s.request_id, o.card_id, s.serial, o.status FROM s JOIN one_card o ON o.serial = s.serial
      WHERE o.card_id <> 0),
owner AS (SELECT card_id, min(request_id) AS owner FROM u GROUP BY 1),
k AS (SELECT request_id, card_id, max((serial, status)) AS m FROM u GROUP BY 1, 2)
""") + """
SELECT k.request_id, k.card_id, k.m[1] AS serial, k.m[2] AS status, coalesce(k.m[2] IN (9, 10), false) AS committed,
       CAST(CASE WHEN k.request_id = o.owner THEN 0 ELSE 60001 END AS INTEGER) AS code
FROM k JOIN owner o USING (card_id)"""

_SELECTIONS = """
sel AS (
  SELECT session_id, seq, pos, lo, hi, false AS reset FROM parsed WHERE code = 0
  UNION ALL
  SELECT session_id, seq, pos, 0, 0, true FROM parsed WHERE code = 20002),
last_reset AS (SELECT session_id, max((seq, pos)) AS r FROM sel WHERE reset GROUP BY 1),
staged AS (
  SELECT s.session_id, s.seq, s.pos, s.lo, s.hi FROM sel s LEFT JOIN last_reset l USING (session_id)
  WHERE NOT s.reset AND (l.r IS NULL OR (s.seq, s.pos) > l.r))
"""

STAGE_SESSION_RANGES_SQL = _with(_PARSE, _SELECTIONS) + "SELECT * FROM staged"

EXPIRE_SESSIONS_SQL = _with(_PARSE, _SELECTIONS, """
sess AS (SELECT session_id, min(ts) AS logon_ts FROM range_submissions GROUP BY 1),
cnt AS (SELECT session_id, count(*) AS n FROM staged GROUP BY 1)
""") + """
SELECT s.session_id, s.logon_ts, s.logon_ts < TIMESTAMP '2024-01-25 00:00:00' AS expired,
       CASE WHEN s.logon_ts < TIMESTAMP '2024-01-25 00:00:00' THEN 0 ELSE coalesce(c.n, 0) END AS n_staged
FROM sess s LEFT JOIN cnt c USING (session_id)"""

# Activation ----------------------------------------------------------------------------

_LATEST = """
latest AS (SELECT card_id, result_code AS code, result_message AS msg
           FROM (SELECT *, row_number() OVER (PARTITION BY card_id ORDER BY seq DESC) AS rn FROM activation_results)
           WHERE rn = 1)
"""

APPLY_ACTIVATION_RESULTS_SQL = _with(_LATEST) + """
SELECT a.card_id, a.activation_id, a.serial,
       CASE WHEN l.card_id IS NULL THEN a.result_code ELSE l.code END AS result_code,
       CASE WHEN l.card_id IS NULL THEN a.result_message ELSE l.msg END AS result_message
FROM activation_cards a LEFT JOIN latest l USING (card_id)"""

ACTIVATION_COUNTS_SQL = """
SELECT a.activation_id, a.request_id, a.phone, a.start_ts, a.closed, c.n AS n_activated
FROM activations a JOIN (SELECT activation_id, count(*) AS n FROM activation_cards WHERE result_code = '0'
                         GROUP BY 1) c USING (activation_id)"""

ACTIVATION_PROGRESS_SQL = """
WITH act AS (SELECT a.request_id, count(*) AS activated FROM activation_cards c JOIN activations a USING (activation_id)
             WHERE c.result_code = '0' GROUP BY 1),
tot AS (SELECT request_id, sum(hi - lo + 1) AS total FROM request_ranges GROUP BY 1)
SELECT request_id, activated, total, activated = total AS complete FROM act JOIN tot USING (request_id)"""

ACTIVATION_MONITOR_SQL = """
SELECT a.request_id, a.phone, c.result_code, c.result_message, count(*) AS n_cards, min(a.start_ts) AS first_start_ts
FROM activation_cards c JOIN activations a USING (activation_id)
GROUP BY a.request_id, a.phone, c.result_code, c.result_message"""

ACTIVATION_OUTCOMES_DAILY_SQL = """
SELECT CAST(a.start_ts AS DATE) AS start_date, count(*) FILTER (WHERE c.result_code = '0') AS n_success,
       count(*) FILTER (WHERE c.result_code IS NOT NULL AND c.result_code <> '0') AS n_failed,
       count(*) FILTER (WHERE c.result_code IS NULL) AS n_pending
FROM activation_cards c JOIN activations a USING (activation_id) GROUP BY 1"""

BATCH_ACTIVATION_OUTCOMES_SQL = """
WITH b AS (SELECT serial, CASE WHEN count(*) = 1 THEN min(batch_id) END AS batch_id FROM cards GROUP BY serial),
p AS (SELECT b.batch_id, count(*) FILTER (WHERE c.result_code = '0') AS n_success,
             count(*) FILTER (WHERE c.result_code IS NOT NULL AND c.result_code <> '0') AS n_failed,
             count(*) FILTER (WHERE c.result_code IS NULL) AS n_pending
      FROM activation_cards c LEFT JOIN b USING (serial) GROUP BY b.batch_id)
SELECT p.batch_id, x.price, p.n_success, p.n_failed, p.n_pending,
       CASE WHEN p.n_success + p.n_failed > 0 THEN CAST(p.n_success AS DOUBLE) / (p.n_success + p.n_failed) END
         AS success_share
FROM p LEFT JOIN batches x ON x.batch_id = p.batch_id"""

_READY = ("c.result_code IS NULL AND c.result_message IS NULL AND "
          "(c.leased_ts IS NULL OR c.leased_ts < TIMESTAMP '2024-02-01 00:00:00' - INTERVAL 30 SECOND)")

LEASE_BACKLOG_SQL = f"""
SELECT c.activation_id, count(*) FILTER (WHERE {_READY}) AS n_ready,
       count(*) FILTER (WHERE c.result_code IS NULL AND c.result_message IS NULL AND NOT ({_READY})) AS n_leased,
       count(*) FILTER (WHERE NOT (c.result_code IS NULL AND c.result_message IS NULL)) AS n_answered
FROM activation_cards c JOIN activations a ON a.activation_id = c.activation_id AND a.closed IS NULL
GROUP BY c.activation_id"""

LEASE_ACTIVATION_BATCH_SQL = _with(_UNIQUE_CARDS, f"""
ready AS (SELECT c.* FROM activation_cards c WHERE {_READY}),
first AS (SELECT min(activation_id) AS activation_id FROM ready),
chosen AS (SELECT r.*, a.phone FROM ready r JOIN first USING (activation_id)
           JOIN activations a ON a.activation_id = r.activation_id WHERE a.phone IS NOT NULL
           ORDER BY r.serial, r.card_id LIMIT 10)
""") + """
SELECT c.activation_id, c.phone, coalesce(o.pin, '0') AS pin, c.serial, c.card_id
FROM chosen c LEFT JOIN one_card o ON o.serial = c.serial"""

CLOSE_ACTIVATED_REQUESTS_SQL = """
WITH waiting AS (
  SELECT DISTINCT request_id FROM activations WHERE closed IS NULL
    AND abs(epoch_us(start_ts) - epoch_us(TIMESTAMP '2024-02-01 00:00:00')) > 5000000),
act AS (SELECT a.request_id, count(*) AS activated FROM activation_cards c JOIN activations a USING (activation_id)
        WHERE c.result_code = '0' GROUP BY 1),
tot AS (SELECT request_id, sum(hi - lo + 1) AS total FROM request_ranges GROUP BY 1),
na AS (SELECT request_id, count(*) AS n_activations FROM activations GROUP BY 1)
SELECT w.request_id, na.n_activations, q.status AS old_status
FROM waiting w JOIN act USING (request_id) JOIN tot USING (request_id) JOIN na USING (request_id)
JOIN requests q USING (request_id)
WHERE act.activated = tot.total"""

PLAN_CARD_ACTIVATIONS_SQL = _with(_UNIQUE_CARDS, """
cmd AS (SELECT activation_id, request_id, phone, start_ts FROM activations),
rr AS (SELECT r.request_id, r.lo, r.hi, row_number() OVER () AS rid, q.status
       FROM request_ranges r LEFT JOIN requests q USING (request_id) WHERE r.lo <= r.hi),
overlap AS (SELECT DISTINCT a.request_id FROM rr a JOIN rr b ON a.rid <> b.rid AND a.lo <= b.hi AND b.lo <= a.hi
            AND (a.request_id = b.request_id OR b.status <> 400)),
near AS (SELECT DISTINCT c.activation_id FROM cmd c JOIN activations o ON o.request_id = c.request_id
         AND o.activation_id <> c.activation_id AND abs(epoch_us(o.start_ts) - epoch_us(c.start_ts)) < 30000000),
act AS (SELECT a.request_id, count(*) AS activated FROM activation_cards c JOIN activations a USING (activation_id)
        WHERE c.result_code = '0' GROUP BY 1),
tot AS (SELECT request_id, sum(hi - lo + 1) AS total FROM request_ranges GROUP BY 1),
ser AS (SELECT DISTINCT r.request_id, x.serial FROM rr r, LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) x),
res AS (SELECT s.request_id, s.serial, coalesce(o.card_id, 0) AS card_id,
               CASE WHEN o.serial IS NULL THEN 0 ELSE o.status END AS status
        FROM ser s LEFT JOIN one_card o ON o.serial = s.serial),
not_sold AS (SELECT request_id, min(serial) AS s FROM res WHERE coalesce(status, -1) <> 5 GROUP BY 1),
queued AS (SELECT DISTINCT c.card_id, a.request_id AS qrid FROM activation_cards c JOIN activations a USING (activation_id)),
elsewhere AS (SELECT r.request_id, min(r.serial) AS s FROM res r JOIN queued q ON q.card_id = r.card_id
              AND q.qrid <> r.request_id WHERE r.status = 5 GROUP BY 1),
dec AS (
  SELECT c.activation_id, c.request_id, CAST(CASE
    WHEN c.phone IS NULL OR c.phone < 66000000 OR c.phone > 69999999 THEN 70006
    WHEN c.request_id IN (SELECT request_id FROM overlap) THEN 70008
    WHEN c.activation_id IN (SELECT activation_id FROM near) THEN 70005
    WHEN q.status IS NULL OR q.status <> 150 THEN 70003
    WHEN coalesce(act.activated, 0) = coalesce(tot.total, 0) THEN 70004
    WHEN ns.s IS NOT NULL THEN 70002
    WHEN el.s IS NOT NULL THEN 70001
    ELSE 0 END AS INTEGER) AS code
  FROM cmd c LEFT JOIN requests q USING (request_id) LEFT JOIN act USING (request_id) LEFT JOIN tot USING (request_id)
  LEFT JOIN not_sold ns USING (request_id) LEFT JOIN elsewhere el USING (request_id))
""") + """
SELECT d.activation_id, d.request_id, d.code,
       CASE WHEN d.code = 0 THEN (SELECT count(DISTINCT serial) FROM res WHERE res.request_id = d.request_id) END
         AS n_cards
FROM dec d"""


# Streams: the final view equals the batch computation on the whole input --------

_UPDATED_QUEUE = _with(_LATEST, """
queue AS (
  SELECT a.card_id, a.activation_id, a.serial,
         CASE WHEN l.card_id IS NULL THEN a.result_code ELSE l.code END AS result_code,
         CASE WHEN l.card_id IS NULL THEN a.result_message ELSE l.msg END AS result_message
  FROM activation_cards a LEFT JOIN latest l USING (card_id))
""")

ACTIVATION_RESULTS_STREAM_SQL = _UPDATED_QUEUE + """,
act AS (SELECT a.request_id, count(*) AS activated FROM queue c JOIN activations a USING (activation_id)
        WHERE c.result_code = '0' GROUP BY 1),
tot AS (SELECT request_id, sum(hi - lo + 1) AS total FROM request_ranges GROUP BY 1)
SELECT request_id, activated, total, activated = total AS complete FROM act JOIN tot USING (request_id)"""

ACTIVATION_MONITOR_STREAM_SQL = _UPDATED_QUEUE + """
SELECT a.request_id, a.phone, c.result_code, c.result_message, count(*) AS n_cards, min(a.start_ts) AS first_start_ts
FROM queue c JOIN activations a USING (activation_id)
GROUP BY a.request_id, a.phone, c.result_code, c.result_message"""

REQUEST_HISTORY_STREAM_SQL = """
SELECT request_id, min(history_id) AS first_history_id, arg_min(status, history_id) AS first_status,
       arg_min(ts, history_id) AS first_ts, max(history_id) AS last_history_id,
       arg_max(status, history_id) AS last_status, arg_max(ts, history_id) AS last_ts
FROM request_history GROUP BY request_id"""

RANGE_CHECK_STREAM_SQL = CHECK_RANGES_SQL


# Sketches and loading ---------------------------------------------------------------

APPROX_CLAIMED_SERIALS_SQL = """
WITH s AS (SELECT DISTINCT q.status, x.serial FROM request_ranges r JOIN requests q USING (request_id),
           LATERAL (SELECT unnest(range(r.lo, r.hi + 1)) AS serial) x WHERE r.lo <= r.hi),
c AS (SELECT status, count(*) AS n FROM s GROUP BY 1)
SELECT q.status, CAST(coalesce(c.n, 0) AS DOUBLE) AS n_serials
FROM (SELECT DISTINCT status FROM requests) q LEFT JOIN c USING (status)"""

APPROX_FRAUD_SHARE_BY_BATCH_SQL = """
SELECT batch_id, count(*) AS n_cards,
       CAST(count(*) FILTER (WHERE serial IN (SELECT serial FROM fraud_cards)) AS DOUBLE) / count(*) AS fraud_share
FROM cards WHERE batch_id IS NOT NULL GROUP BY batch_id HAVING count(*) >= 1000"""


DAILY_STATUS_BALANCE_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(min(CAST(ts AS DATE)), max(CAST(ts AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
              FROM request_history),
spent AS (SELECT request_id, sum(hi - lo + 1) AS n_cards, sum((hi - lo + 1) * face_value) AS amount
          FROM request_ranges WHERE request_id IN (SELECT request_id FROM requests) GROUP BY 1),
now AS (SELECT d.day, h.request_id, max_by(h.status, h.history_id) AS status
        FROM days d JOIN request_history h ON CAST(h.ts AS DATE) <= d.day GROUP BY 1, 2)
SELECT day, status, count(*) AS n_requests, CAST(coalesce(sum(n_cards), 0) AS BIGINT) AS n_cards,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS amount
FROM now LEFT JOIN spent USING (request_id) GROUP BY 1, 2"""

CLAIMED_STOCK_CONFLICTS_SQL = """
WITH stock AS (SELECT DISTINCT lo, hi FROM warehouse_ranges WHERE lo <= hi),
claimed AS (SELECT DISTINCT r.request_id, s.lo AS stock_lo, s.hi AS stock_hi,
                   unnest(range(greatest(r.lo, s.lo), least(r.hi, s.hi) + 1)) AS serial
            FROM request_ranges r JOIN requests q ON q.request_id = r.request_id AND q.status <> 400
            JOIN stock s ON r.lo <= r.hi AND r.lo <= s.hi AND s.lo <= r.hi)
SELECT request_id, stock_lo, stock_hi, count(*) AS n_serials, min(serial) AS first_serial, max(serial) AS last_serial
FROM claimed GROUP BY 1, 2, 3"""

RESTORE_WRITTEN_OFF_CARDS_SQL = _with(_UNIQUE_CARDS, """
ser AS (SELECT DISTINCT q.request_id, unnest(range(r.lo, r.hi + 1)) AS serial
        FROM requests q JOIN request_ranges r ON r.request_id = q.request_id AND r.lo <= r.hi WHERE q.status = 300),
found AS (SELECT s.request_id, s.serial, c.card_id, c.status, c.version
          FROM ser s LEFT JOIN one_card o ON o.serial = s.serial LEFT JOIN cards c ON c.card_id = o.card_id),
res AS (SELECT f.request_id, f.serial, coalesce(f.card_id, 0) AS card_id,
               CASE WHEN f.card_id IS NULL THEN 0 ELSE f.status END AS old_status,
               CASE WHEN f.card_id IS NULL THEN 0 WHEN f.status = 10 THEN coalesce(
                 (SELECT max_by(h.status, h.version) FROM card_history h
                  WHERE h.card_id = f.card_id AND h.version < f.version), 10) ELSE f.status END AS new_status
        FROM found f)
""") + """
SELECT q.request_id, r.serial, r.card_id, r.old_status, r.new_status,
       CASE WHEN r.serial IS NULL THEN 50901
            WHEN bool_or(coalesce(r.new_status, 0) = 10) OVER (PARTITION BY q.request_id) THEN 50916 ELSE 0 END AS code
FROM requests q LEFT JOIN res r ON r.request_id = q.request_id WHERE q.status = 300"""

LEASE_ALL_ACTIVATIONS_SQL = _with(_UNIQUE_CARDS, """
poll AS (SELECT max(leased_ts) AS as_of FROM activation_cards),
ready AS (SELECT DISTINCT c.activation_id, c.serial, c.card_id FROM activation_cards c, poll
          WHERE c.result_code IS NULL AND c.result_message IS NULL
            AND (c.leased_ts IS NULL OR c.leased_ts < poll.as_of - INTERVAL 30 SECONDS)),
placed AS (SELECT *, row_number() OVER (PARTITION BY activation_id ORDER BY serial, card_id) AS place FROM ready)
""") + """
SELECT p.activation_id, a.phone, CASE WHEN o.serial IS NULL THEN '0' ELSE o.pin END AS pin, p.serial, p.card_id
FROM placed p JOIN activations a ON a.activation_id = p.activation_id AND a.phone IS NOT NULL
LEFT JOIN one_card o ON o.serial = p.serial WHERE p.place <= 10"""


STAGE_SELECTION_CODES_SQL = _with(_PARSE, "logons AS (SELECT session_id, min(ts) AS logon_ts FROM range_submissions GROUP BY 1)") + """
SELECT p.session_id, p.seq, p.pos, coalesce(p.lo, 0) AS lo, coalesce(p.hi, 0) AS hi,
       CAST(CASE WHEN p.code = 0 AND CAST(l.logon_ts AS DATE) < CAST(s.ts AS DATE) THEN 81003 ELSE 0 END AS INTEGER) AS code
FROM parsed p JOIN range_submissions s USING (submission_id) JOIN logons l ON l.session_id = p.session_id
WHERE p.code IN (0, 20002)"""

REBUILD_WAREHOUSE_RANGES_SQL = """
WITH stock AS (SELECT serial FROM cards GROUP BY serial HAVING count(*) = 1 AND min(status) = 1),
placed AS (SELECT serial, serial - row_number() OVER (ORDER BY serial) AS run,
                  EXISTS (SELECT 1 FROM warehouse_ranges w WHERE serial BETWEEN w.lo AND w.hi) AS covered FROM stock),
runs AS (SELECT min(serial) AS lo, max(serial) AS hi, count(*) FILTER (WHERE covered) AS n_covered FROM placed GROUP BY run)
SELECT lo, hi, n_covered, EXISTS (SELECT 1 FROM warehouse_ranges w WHERE w.lo = r.lo AND w.hi = r.hi) AS listed FROM runs r"""

REFUND_BOOKS_AUDIT_SQL = f"""
WITH progress AS ({ACTIVATION_PROGRESS_SQL}),
last_state AS (SELECT * FROM request_history h
               WHERE history_id = (SELECT max(history_id) FROM request_history g WHERE g.request_id = h.request_id)),
serials AS (SELECT request_id, unnest(range(r.lo, r.hi + 1)) AS serial
            FROM request_ranges r JOIN requests q USING (request_id) WHERE q.status = 300 AND r.lo <= r.hi)
SELECT 'missing_request' AS rule, request_id AS record_id
FROM (SELECT request_id FROM request_ranges UNION SELECT request_id FROM request_history UNION SELECT request_id FROM activations)
WHERE request_id NOT IN (SELECT request_id FROM requests)
UNION SELECT 'missing_activation', activation_id FROM activation_cards
WHERE activation_id NOT IN (SELECT activation_id FROM activations)
UNION SELECT 'request_state', q.request_id FROM requests q LEFT JOIN last_state h ON h.request_id = q.request_id
WHERE h.request_id IS NULL OR (q.status, q.payment_type, q.bank_id) <> (h.status, h.payment_type, h.bank_id)
   OR q.bank_account IS DISTINCT FROM h.bank_account OR q.person_account IS DISTINCT FROM h.person_account
UNION SELECT 'card_state', card_id FROM cards c WHERE card_id IN (SELECT card_id FROM card_history)
  AND NOT EXISTS (SELECT 1 FROM card_history h WHERE h.card_id = c.card_id AND h.version = c.version AND h.status = c.status)
UNION SELECT 'not_written_off', request_id FROM serials
WHERE serial NOT IN (SELECT serial FROM cards GROUP BY serial HAVING count(*) = 1 AND min(status) IN (9, 10))
UNION SELECT 'not_activated', request_id FROM requests
WHERE status = 600 AND request_id NOT IN (SELECT request_id FROM progress WHERE complete)"""


def _blank_count_sql() -> str:
    from ..sources.schemas import SCHEMAS
    from pyspark.sql.types import StringType
    parts = []
    for name, schema in SCHEMAS.items():
        strings = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
        blanks = " + ".join(f"CAST(coalesce(regexp_full_match({c}, '[\\s\\v\\x{{85}}\\p{{Z}}]*'), false) AS BIGINT)"
                            for c in strings) or "0"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS n_rows, "
                     f"CAST(coalesce(sum({blanks}), 0) AS BIGINT) AS n_blank_nulled FROM {name}")
    return "\nUNION ALL\n".join(parts)


LOAD_REFUND_TABLES_SQL = _blank_count_sql()


def oracle_sql() -> dict[str, str]:
    """Job name -> reference SQL, for every job with an exactly stated result."""
    out = {}
    for name, value in globals().items():
        if name.endswith("_SQL") and isinstance(value, str):
            out[name[:-4].lower()] = value
    return out
