r"""DuckDB reference SQL for the queries whose results SQL can state exactly.

Each statement runs over views named after the tables (members, claim_lines,
sdoh, claim_csv_lines) and states the query's result directly — latest
member record by window, distinct lines by window, conditional counts and
sums — so that tests can compare the Spark jobs against an independent
formulation. Rates use exact integer half-even rounding; DuckDB's HUGEINT
counts and sums are cast back to BIGINT.
"""

from __future__ import annotations

CATEGORY_NAMES = ["emergency", "inpatient", "outpatient", "pharmacy", "primary_care", "specialist"]
_CAT_LIST = ", ".join(f"'{c}'" for c in CATEGORY_NAMES)

CATEGORY = (
    f"CASE WHEN replace(lower(trim(service_category)), ' ', '_') IN ({_CAT_LIST}) "
    "THEN replace(lower(trim(service_category)), ' ', '_') END"
)

PLAN = r"""CASE lower(regexp_replace(regexp_replace(plan_type, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
    WHEN 'hmo' THEN 'HMO' WHEN 'ppo' THEN 'PPO' WHEN 'medicaid mco' THEN 'Medicaid MCO'
    WHEN 'medicare advantage' THEN 'Medicare Advantage' END"""


def rate(num: str, den: str, scale: int = 1, factor: int = 100) -> str:
    """factor·num/den rounded half-even to `scale` decimals in integer arithmetic; NULL for den 0."""
    unit = 10**scale * factor
    n = f"({unit} * ({num}))"
    q, r = f"({n} // ({den}))", f"({n} % ({den}))"
    up = f"(2 * {r} > ({den}) OR (2 * {r} = ({den}) AND {q} % 2 = 1))"
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({q} + CASE WHEN {up} THEN 1 ELSE 0 END)::DOUBLE / {10**scale} END"


CURRENT = """cur AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at DESC) AS _rn FROM members
    ) WHERE _rn = 1
)"""

LINES = f"""lines AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id, line_no) AS _rn FROM claim_lines
    ) WHERE _rn = 1
),
cl AS (SELECT *, {CATEGORY} AS category FROM lines)"""

TOTALS = (
    """tot AS (
    SELECT member_id,
        sum(paid_amount) FILTER (WHERE plan_year = 1) AS y1_sum,
        count(*) FILTER (WHERE plan_year = 1) AS y1_lines,
        count(paid_amount) FILTER (WHERE plan_year = 1) AS y1_priced,
        max(paid_amount) FILTER (WHERE plan_year = 1) AS y1_max,
"""
    + "".join(f"        sum(paid_amount) FILTER (WHERE plan_year = 1 AND category = '{c}') AS p_{c},\n" for c in CATEGORY_NAMES)
    + """        count(*) FILTER (WHERE plan_year = 1 AND category = 'emergency') AS er,
        count(*) FILTER (WHERE plan_year = 1 AND category = 'inpatient') AS ip,
        sum(paid_amount) FILTER (WHERE plan_year = 2) AS y2_sum
    FROM cl WHERE plan_year IN (1, 2) GROUP BY member_id
)"""
)

CONDS = ["cond_diabetes", "cond_chf", "cond_copd", "cond_ckd", "cond_depression", "cond_hypertension"]
SDOH_COLS = ["adi_proxy", "food_insecurity_rate", "transport_barrier_rate", "broadband_access_rate"]
PLANS = [("HMO", "plan_hmo"), ("Medicaid MCO", "plan_medicaid_mco"), ("Medicare Advantage", "plan_medicare_advantage"), ("PPO", "plan_ppo")]

FEATURE_SELECT = (
    "c.member_id, c.age, c.months_enrolled_y1, "
    + ", ".join(f"c.{x}" for x in CONDS)
    + """,
        coalesce(t.y1_sum::DOUBLE, 0) AS y1_total_paid,
        coalesce(t.y1_lines, 0)::BIGINT AS y1_claim_count,
        coalesce(CASE WHEN t.y1_priced > 0 THEN t.y1_sum::DOUBLE / t.y1_priced END, 0) AS y1_avg_claim,
        coalesce(t.y1_max::DOUBLE, 0) AS y1_max_claim, """
    + ", ".join(f"coalesce(t.p_{c}::DOUBLE, 0) AS y1_paid_{c}" for c in CATEGORY_NAMES)
    + """,
        coalesce(t.er, 0)::BIGINT AS y1_er_visits, coalesce(t.ip, 0)::BIGINT AS y1_ip_admits, """
    + ", ".join(f"s.{x}" for x in SDOH_COLS)
    + ", ("
    + " + ".join(f"coalesce(c.{x}, 0)" for x in CONDS)
    + ")::INT AS condition_count, (c.sex IS NOT DISTINCT FROM 'F')::INT AS sex_f, "
    + ", ".join(f"(c.plan IS NOT DISTINCT FROM '{p}')::INT AS {n}" for p, n in PLANS)
    + ", coalesce(t.y2_sum::DOUBLE, 0) AS y2_total_paid"
)

FEATURES = f"""{CURRENT},
curp AS (SELECT *, {PLAN} AS plan FROM cur),
{LINES},
{TOTALS},
base AS (
    SELECT {FEATURE_SELECT}
    FROM curp c LEFT JOIN tot t USING (member_id) LEFT JOIN sdoh s ON s.zip3 = c.zip3
),
thr AS (SELECT quantile_cont(y2_total_paid, 0.9) AS threshold, count(*) AS n FROM base),
feat AS (SELECT base.*, (y2_total_paid >= threshold)::INT AS target_high_cost_y2 FROM base, thr)"""

FEATURE_OUTPUT = (
    "member_id, age, months_enrolled_y1, "
    + ", ".join(CONDS)
    + ", y1_total_paid, y1_claim_count, y1_avg_claim, y1_max_claim, "
    + ", ".join(f"y1_paid_{c}" for c in CATEGORY_NAMES)
    + ", y1_er_visits, y1_ip_admits, "
    + ", ".join(SDOH_COLS)
    + ", condition_count, sex_f, "
    + ", ".join(n for _, n in PLANS)
    + ", y2_total_paid, target_high_cost_y2"
)

MEMBER_FEATURES_SQL = f"WITH {FEATURES} SELECT {FEATURE_OUTPUT} FROM feat"


def _visits(year: int = 2) -> str:
    counts = ",\n        ".join(f"count(*) FILTER (WHERE category = '{c}') AS n_{c}" for c in CATEGORY_NAMES)
    filled = ", ".join(f"coalesce(v.n_{c}, 0)::BIGINT AS n_{c}" for c in CATEGORY_NAMES)
    return f"""{CURRENT},
{LINES},
vc AS (
    SELECT member_id,
        {counts}
    FROM cl WHERE plan_year = {year} GROUP BY member_id
),
mv AS (
    SELECT c.*, {PLAN} AS plan, {filled}
    FROM cur c LEFT JOIN vc v USING (member_id)
),
mvx AS (
    SELECT *, n_primary_care AS pc, n_specialist AS sp, n_inpatient AS ip, n_emergency AS ed, n_pharmacy AS rx FROM mv
)"""


MEASURE_DEFS = [
    (1, "Diabetes care engagement (proxy CDC measure)", "cond_diabetes = 1", "pc + sp >= 2"),
    (2, "Follow-up after inpatient stay (FUH-style)", "ip >= 1", "pc + sp >= 1"),
    (3, "Members not ED-reliant (EDU-style, inverse)", "ed + pc > 0", "ed <= pc"),
    (4, "Behavioral health engagement (AMM-style proxy)", "cond_depression = 1", "pc + sp >= 1"),
    (5, "Chronic pharmacy engagement (PDC-inspired proxy)", "greatest(" + ", ".join(CONDS) + ") >= 1", "rx >= 4"),
]


def _measure_rows(group: str | None) -> str:
    sel = f"{group} AS grp, " if group else ""
    grp = f" GROUP BY {group}" if group else ""
    parts = [
        f"SELECT {sel}{o} AS ordinal, '{label}' AS measure, count(*) FILTER (WHERE {e}) AS e, "
        f"count(*) FILTER (WHERE ({e}) AND ({m})) AS n FROM mvx{grp}"
        for o, label, e, m in MEASURE_DEFS
    ]
    return "\nUNION ALL\n".join(parts)


def _measures_sql(group: str | None, out_name: str | None, year: int = 2) -> str:
    head = f"grp AS {out_name}, " if group else ""
    return (
        f"WITH {_visits(year)},\nm AS (\n{_measure_rows(group)}\n)\n"
        f"SELECT {head}ordinal::INT AS ordinal, measure, e::BIGINT AS eligible_population, n::BIGINT AS numerator, "
        f"{rate('n', 'e')} AS rate_pct FROM m"
    )


QUALITY_MEASURES_SQL = _measures_sql(None, None)
QUALITY_MEASURES_BY_PLAN_SQL = _measures_sql("plan", "plan_type")
QUALITY_MEASURES_BY_AREA_SQL = _measures_sql("zip3", "zip3")


def _single_measure_sql(ordinal: int) -> str:
    return (
        f"SELECT measure, eligible_population, numerator, rate_pct FROM ({QUALITY_MEASURES_SQL}) q "
        f"WHERE ordinal = {ordinal}"
    )


QUALITY_MEASURE_REPORT_SQL = (
    f"SELECT 'overall' AS scope, NULL::VARCHAR AS plan_type, measure, eligible_population, numerator, rate_pct "
    f"FROM ({QUALITY_MEASURES_SQL}) o UNION ALL "
    f"SELECT 'plan', plan_type, measure, eligible_population, numerator, rate_pct FROM ({QUALITY_MEASURES_BY_PLAN_SQL}) p"
)

MEASURE_CSV_EXPORT_SQL = (
    f"SELECT 'overall' AS file, NULL::VARCHAR AS plan_type, measure, eligible_population, numerator, rate_pct "
    f"FROM ({QUALITY_MEASURES_SQL}) o UNION ALL "
    f"SELECT 'by_plan', plan_type, measure, eligible_population, numerator, rate_pct FROM ({QUALITY_MEASURES_BY_PLAN_SQL}) p"
)

MEMBER_VISIT_CROSSTAB_SQL = f"WITH {_visits(2)} SELECT member_id, " + ", ".join(f"n_{c}" for c in CATEGORY_NAMES) + " FROM mv"

MEMBER_MEASURE_GAPS_SQL = f"WITH {_visits(2)} " + " UNION ALL ".join(
    f"SELECT member_id, plan AS plan_type, '{label}' AS measure, ({m}) AS met FROM mvx WHERE {e}"
    for _, label, e, m in MEASURE_DEFS
)

COHORT_MEMBERS_SQL = f"WITH {_visits(2)} SELECT member_id, (pc + sp)::BIGINT AS visits FROM mvx WHERE cond_diabetes = 1 AND pc + sp >= 2"

SCORED = f"""{FEATURES},
sc AS (
    SELECT 'claim_count' AS model, member_id, y1_claim_count::DOUBLE AS score, target_high_cost_y2 AS label FROM feat
    UNION ALL
    SELECT 'total_paid', member_id, y1_total_paid::DOUBLE, target_high_cost_y2 FROM feat
),
rk AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY score DESC, member_id) AS rank FROM sc
),
tots AS (SELECT model, count(*) AS n_members, count(*) FILTER (WHERE label = 1) AS n_positive FROM sc GROUP BY model),
ps AS (
    SELECT model, score, count(*) FILTER (WHERE label = 1) AS n_pos, count(*) FILTER (WHERE label <> 1) AS n_neg
    FROM sc GROUP BY model, score
),
conf AS (
    SELECT model, score, n_pos::BIGINT AS n_pos, n_neg::BIGINT AS n_neg,
        (sum(n_pos) OVER w)::BIGINT AS tp, (sum(n_neg) OVER w)::BIGINT AS fp
    FROM ps WINDOW w AS (PARTITION BY model ORDER BY score DESC ROWS UNBOUNDED PRECEDING)
)"""

MEMBER_SCORE_RANK_SQL = f"WITH {SCORED} SELECT model, member_id, score, label, rank::BIGINT AS rank FROM rk"
CUMULATIVE_CONFUSION_SQL = f"WITH {SCORED} SELECT model, score, n_pos, n_neg, tp, fp FROM conf"
ROC_AUC_SQL = f"""WITH {SCORED}
SELECT model,
    CASE WHEN sum(n_pos) > 0 AND sum(n_neg) > 0 THEN
        sum(n_neg::DOUBLE * (tp - n_pos)::DOUBLE + n_neg::DOUBLE * n_pos::DOUBLE / 2.0) / (sum(n_pos)::DOUBLE * sum(n_neg)::DOUBLE)
    END AS roc_auc,
    sum(n_pos)::BIGINT AS n_pos, sum(n_neg)::BIGINT AS n_neg
FROM conf GROUP BY model"""
AVERAGE_PRECISION_SQL = f"""WITH {SCORED}
SELECT model, CASE WHEN sum(n_pos) > 0 THEN sum(n_pos * tp / (tp + fp)::DOUBLE) / sum(n_pos) END AS average_precision
FROM conf GROUP BY model"""


def _topk(ks: list[str]) -> str:
    values = ", ".join(f"({k}::DECIMAL(4,2))" for k in ks)
    return f"""WITH {SCORED},
budgets AS (SELECT * FROM (VALUES {values}) b(k)),
cut AS (SELECT t.model, b.k, greatest(1, floor(t.n_members * b.k))::BIGINT AS n, t.n_members, t.n_positive FROM tots t, budgets b),
hits AS (
    SELECT c.model, c.k, c.n, c.n_members, c.n_positive,
        (count(*) FILTER (WHERE r.label = 1 AND r.rank <= c.n))::BIGINT AS hits
    FROM cut c JOIN rk r ON r.model = c.model GROUP BY c.model, c.k, c.n, c.n_members, c.n_positive
)"""


DEFAULT_KS = ["0.05", "0.10", "0.20"]
LIFT_AT_K_SQL = _topk(DEFAULT_KS) + " SELECT model, k, n, hits, CASE WHEN n_positive > 0 THEN (hits / n::DOUBLE) / (n_positive / n_members::DOUBLE) END AS lift FROM hits"
CAPTURE_AT_K_SQL = _topk(DEFAULT_KS) + " SELECT model, k, n, hits, CASE WHEN n_positive > 0 THEN hits / n_positive::DOUBLE END AS capture FROM hits"
GAIN_CURVE_SQL = (
    _topk([f"{i * 0.02:.2f}" for i in range(1, 26)])
    + " SELECT model, k, n, hits, CASE WHEN n_positive > 0 THEN hits / n_positive::DOUBLE END AS capture, k::DOUBLE AS random_capture FROM hits"
)
OUTREACH_TOP_FRACTION_SQL = f"""WITH {SCORED}
SELECT r.model, r.member_id, r.rank::BIGINT AS rank, r.score, r.label
FROM rk r JOIN tots t USING (model) WHERE r.rank <= greatest(1, floor(t.n_members * 0.05::DECIMAL(4,2)))"""

POPULATION_SUMMARY_SQL = f"""WITH {FEATURES},
agg AS (SELECT count(*) AS n, count(*) FILTER (WHERE target_high_cost_y2 = 1) AS pos FROM feat)
SELECT n::BIGINT AS n_members, (n - ceil(n * 0.25::DECIMAL(4,2)))::BIGINT AS n_train,
    ceil(n * 0.25::DECIMAL(4,2))::BIGINT AS n_test, pos::BIGINT AS n_positive, {rate('pos', 'n', scale=4, factor=1)} AS base_rate
FROM agg"""

_FEATURE_PART = f"WITH {FEATURES} SELECT "
MEMBER_UTILIZATION_SUMMARY_SQL = _FEATURE_PART + "member_id, y1_total_paid, y1_claim_count, y1_avg_claim, y1_max_claim FROM feat"
MEMBER_SPEND_BY_CATEGORY_SQL = _FEATURE_PART + "member_id, " + ", ".join(f"y1_paid_{c}" for c in CATEGORY_NAMES) + " FROM feat"
MEMBER_ACUTE_VISIT_COUNTS_SQL = _FEATURE_PART + "member_id, y1_er_visits, y1_ip_admits FROM feat"
MEMBER_OUTCOME_SPEND_SQL = _FEATURE_PART + "member_id, y2_total_paid FROM feat"
HIGH_COST_LABEL_SQL = _FEATURE_PART + "member_id, y2_total_paid, target_high_cost_y2 FROM feat"
COST_THRESHOLD_SQL = f"WITH {FEATURES} SELECT threshold, n::BIGINT AS n_members FROM thr"
MEMBER_SDOH_ENRICH_SQL = f"""WITH {CURRENT}
SELECT c.member_id, c.zip3, s.adi_proxy, s.food_insecurity_rate, s.transport_barrier_rate, s.broadband_access_rate
FROM cur c LEFT JOIN sdoh s ON s.zip3 = c.zip3"""
MEMBER_ENCODINGS_SQL = _FEATURE_PART + "member_id, condition_count, sex_f, plan_hmo, plan_medicaid_mco, plan_medicare_advantage, plan_ppo FROM feat"

EXPECTED_COST_SCORE_SQL = f"""WITH {CURRENT},
e AS (
    SELECT c.member_id, c.months_enrolled_y1,
        CASE WHEN c.age IS NULL OR s.adi_proxy IS NULL THEN NULL ELSE
            (1200.0 + 45.0 * greatest(c.age - 40, 0)::DOUBLE)
            * (CASE WHEN c.cond_diabetes = 1 THEN 1.9 ELSE 1.0 END)
            * (CASE WHEN c.cond_chf = 1 THEN 3.2 ELSE 1.0 END)
            * (CASE WHEN c.cond_copd = 1 THEN 2.4 ELSE 1.0 END)
            * (CASE WHEN c.cond_ckd = 1 THEN 2.8 ELSE 1.0 END)
            * (CASE WHEN c.cond_depression = 1 THEN 1.5 ELSE 1.0 END)
            * (CASE WHEN c.cond_hypertension = 1 THEN 1.3 ELSE 1.0 END)
            * (1.0 + 0.6 * s.adi_proxy)
        END AS expected_cost
    FROM cur c LEFT JOIN sdoh s ON s.zip3 = c.zip3
)
SELECT member_id, expected_cost, expected_cost * months_enrolled_y1 / 12.0 AS prorated_cost FROM e"""

DISTINCT_PLAN_TYPES_SQL = f"WITH {CURRENT} SELECT {PLAN} AS plan_type, count(*)::BIGINT AS n_members FROM cur GROUP BY 1"

MEMBER_CURRENT_SNAPSHOT_SQL = f"WITH {CURRENT} SELECT * FROM cur"

_LINE_COLS = "claim_id, line_no, member_id, plan_year, service_category, paid_amount, service_day"
CLAIM_LINES_DEDUP_LOAD_SQL = f"WITH {LINES} SELECT {_LINE_COLS}, received_at FROM lines"

YEAR_CATEGORY_CLAIMS_SQL = (
    f"WITH {LINES} SELECT claim_id, line_no, member_id, plan_year, category, paid_amount, service_day FROM cl WHERE plan_year = 2"
)

COHORT_CLAIMS_SQL = f"""WITH {CURRENT}, {LINES}
SELECT {_LINE_COLS} FROM lines
WHERE member_id IN (SELECT member_id FROM cur WHERE {PLAN} = 'Medicare Advantage')"""

CLAIM_LINES_VALIDATION_SQL = f"""WITH {LINES}
SELECT claim_id, line_no, member_id,
    CASE
        WHEN member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) THEN 'unknown_member'
        WHEN plan_year IS NULL OR plan_year NOT IN (1, 2) THEN 'bad_year'
        WHEN category IS NULL THEN 'bad_category'
        WHEN paid_amount IS NULL THEN 'missing_amount'
        WHEN service_day IS NULL THEN 'missing_day'
    END AS reason
FROM cl"""
CLAIM_LINES_VALIDATION_SQL = (
    f"SELECT claim_id, line_no, member_id, reason IS NULL AS valid, reason FROM ({CLAIM_LINES_VALIDATION_SQL}) v"
)

UNKNOWN_MEMBER_CLAIMS_SQL = f"""WITH {LINES}
SELECT plan_year, count(*)::BIGINT AS lines, count(DISTINCT member_id)::BIGINT AS members,
    coalesce(sum(paid_amount), 0)::DECIMAL(22,2) AS paid
FROM lines WHERE member_id NOT IN (SELECT member_id FROM members WHERE member_id IS NOT NULL) GROUP BY plan_year"""

MEMBER_YEAR_SPEND_SQL = f"""WITH {LINES}
SELECT member_id, plan_year, count(*)::BIGINT AS lines, coalesce(sum(paid_amount), 0)::DECIMAL(22,2) AS paid,
    max(received_at) AS last_received_at
FROM lines GROUP BY member_id, plan_year"""

_UTC_DAY = "(received_at AT TIME ZONE 'UTC')::DATE"

LATE_CLAIMS_REPORT_SQL = f"""WITH {LINES},
lag AS (
    SELECT plan_year, paid_amount,
        datediff('day', DATE '2024-01-01' + (365 * (plan_year - 1) + service_day - 1)::INT, {_UTC_DAY}) AS lag_days
    FROM lines WHERE service_day IS NOT NULL
)
SELECT plan_year, count(*)::BIGINT AS lines, (count(*) FILTER (WHERE lag_days > 90))::BIGINT AS late_lines,
    (count(*) FILTER (WHERE lag_days > 90)) / count(*)::DOUBLE AS late_share,
    coalesce(sum(paid_amount) FILTER (WHERE lag_days > 90), 0)::DECIMAL(22,2) AS late_paid,
    max(lag_days)::INT AS max_lag_days
FROM lag GROUP BY plan_year"""

STREAMING_DAILY_ARRIVALS_SQL = f"""WITH {LINES}
SELECT {_UTC_DAY} AS day, category, count(*)::BIGINT AS lines, coalesce(sum(paid_amount), 0)::DECIMAL(22,2) AS paid
FROM cl GROUP BY 1, 2"""

STREAMING_HIGH_COST_ALERTS_SQL = f"""WITH {LINES},
run AS (
    SELECT member_id, received_at, claim_id, line_no,
        sum(coalesce(paid_amount, 0)) OVER (
            PARTITION BY member_id ORDER BY received_at, claim_id, line_no ROWS UNBOUNDED PRECEDING
        ) AS running_paid
    FROM lines WHERE plan_year = 2
),
hit AS (
    SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY received_at, claim_id, line_no) AS _k
    FROM run WHERE running_paid >= 100000.00
)
SELECT member_id, received_at AS alert_at, running_paid::DECIMAL(22,2) AS running_paid FROM hit WHERE _k = 1"""

SPEND_BY_PLAN_AND_CATEGORY_SQL = f"""WITH {CURRENT}, {LINES}
SELECT l.plan_year, {PLAN} AS plan_type, l.category, count(*)::BIGINT AS lines,
    count(DISTINCT l.member_id)::BIGINT AS members, coalesce(sum(l.paid_amount), 0)::DECIMAL(22,2) AS paid
FROM cl l JOIN cur c USING (member_id) GROUP BY 1, 2, 3"""

COST_BY_DEPRIVATION_BAND_SQL = f"""WITH {FEATURES},
b AS (SELECT *, CASE WHEN adi_proxy IS NOT NULL THEN least(floor(round(adi_proxy * 1000) * 5 / 1000), 4) / 5.0 END AS band FROM feat)
SELECT band::DOUBLE AS band, count(*)::BIGINT AS members, avg(y2_total_paid) AS mean_y2_paid,
    (count(*) FILTER (WHERE target_high_cost_y2 = 1))::BIGINT AS high_cost,
    (count(*) FILTER (WHERE target_high_cost_y2 = 1)) / count(*)::DOUBLE AS high_cost_share
FROM b GROUP BY band"""

_PLAN_FROM_FLAGS = (
    "CASE WHEN plan_hmo = 1 THEN 'HMO' WHEN plan_medicaid_mco = 1 THEN 'Medicaid MCO' "
    "WHEN plan_medicare_advantage = 1 THEN 'Medicare Advantage' WHEN plan_ppo = 1 THEN 'PPO' END"
)

HIGH_COST_PROFILE_BY_PLAN_SQL = f"""WITH {FEATURES},
g AS (
    SELECT {_PLAN_FROM_FLAGS} AS plan_type, count(*) AS members,
        count(*) FILTER (WHERE target_high_cost_y2 = 1) AS high_cost, sum(y2_total_paid) AS y2_paid,
        sum(CASE WHEN target_high_cost_y2 = 1 THEN y2_total_paid ELSE 0.0 END) AS hc_paid
    FROM feat GROUP BY 1
)
SELECT plan_type, members::BIGINT AS members, high_cost::BIGINT AS high_cost, high_cost / members::DOUBLE AS high_cost_share,
    y2_paid, CASE WHEN y2_paid <> 0 THEN hc_paid / y2_paid END AS high_cost_paid_share
FROM g"""

CONDITION_COST_PROFILE_SQL = f"WITH {FEATURES} " + " UNION ALL ".join(
    f"SELECT '{c}' AS condition, (count(*) FILTER (WHERE cond_{c} = 1))::BIGINT AS members, "
    f"avg(y1_total_paid) FILTER (WHERE cond_{c} = 1) AS mean_y1_paid, "
    f"avg(y2_total_paid) FILTER (WHERE cond_{c} = 1) AS mean_y2_paid, "
    f"avg(target_high_cost_y2::DOUBLE) FILTER (WHERE cond_{c} = 1) AS high_cost_share FROM feat"
    for c in ["diabetes", "chf", "copd", "ckd", "depression", "hypertension"]
)

COST_PERSISTENCE_BY_DECILE_SQL = f"""WITH {FEATURES},
r AS (SELECT *, row_number() OVER (ORDER BY y1_total_paid DESC, member_id) AS rank, count(*) OVER () AS n FROM feat),
d AS (SELECT *, (floor(10 * (rank - 1) / n) + 1)::INT AS decile FROM r)
SELECT decile, count(*)::BIGINT AS members, min(y1_total_paid) AS min_y1_paid, max(y1_total_paid) AS max_y1_paid,
    avg(y2_total_paid) AS mean_y2_paid, avg(target_high_cost_y2::DOUBLE) AS high_cost_share
FROM d GROUP BY decile"""

PREDICT_PROBA_SQL = f"""WITH {FEATURES}
SELECT member_id, 1.0 / (1.0 + exp(-(-3.0 + 0.25 * y1_claim_count::DOUBLE + 0.3 * condition_count::DOUBLE))) AS score FROM feat"""
PREDICT_CLASS_SQL = f"SELECT member_id, score, CASE WHEN score IS NULL THEN NULL ELSE (score > 0.5)::INT END AS predicted FROM ({PREDICT_PROBA_SQL}) p"

PHARMACY_GAP_TOP_SPENDERS_SQL = f"""WITH {SCORED},
{_visits(2).replace(CURRENT + ",", "", 1).replace(LINES + ",", "", 1)},
top AS (
    SELECT r.member_id, r.rank, r.score FROM rk r JOIN tots t USING (model)
    WHERE r.model = 'total_paid' AND r.rank <= greatest(1, floor(t.n_members * 0.05::DECIMAL(4,2)))
)
SELECT t.member_id, t.rank::BIGINT AS rank, t.score AS y1_total_paid, m.rx::BIGINT AS rx
FROM top t JOIN mvx m USING (member_id)
WHERE greatest({", ".join(CONDS)}) >= 1 AND NOT (m.rx >= 4)"""

_VERSION = f"({', '.join(['age', 'sex', 'plan_type', 'zip3', 'months_enrolled_y1', *CONDS])})"
_VERSION_COLS = f"age, sex, plan_type, zip3, months_enrolled_y1, {', '.join(CONDS)}"
MEMBER_VERSION_HISTORY_SQL = f"""WITH d AS (SELECT DISTINCT * FROM members),
o AS (SELECT *, lag(updated_at) OVER w AS before, {_VERSION} AS now, lag({_VERSION}) OVER w AS last
    FROM d WINDOW w AS (PARTITION BY member_id ORDER BY updated_at)),
v AS (SELECT * FROM o WHERE before IS NULL OR now IS DISTINCT FROM last)
SELECT member_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY member_id ORDER BY updated_at) AS valid_to, {_VERSION_COLS}
FROM v"""

_SERVICE_DATE = "(DATE '2024-01-01' + (365 * (plan_year - 1) + service_day - 1)::INT)"
CLAIMS_PLAN_AT_SERVICE_SQL = f"""WITH {LINES},
dated AS (SELECT claim_id, line_no, member_id, {_SERVICE_DATE} AS service_date, paid_amount FROM lines),
m AS (SELECT DISTINCT member_id, updated_at, (updated_at AT TIME ZONE 'UTC')::DATE AS day, {PLAN} AS plan FROM members),
ranked AS (SELECT d.*, m.plan, row_number() OVER (PARTITION BY claim_id, line_no ORDER BY
        (day <= service_date) DESC, CASE WHEN day <= service_date THEN updated_at END DESC, updated_at) AS place
    FROM dated d LEFT JOIN m USING (member_id))
SELECT claim_id, line_no, member_id, service_date::DATE AS service_date,
    CASE WHEN service_date IS NOT NULL THEN plan END AS plan_type, paid_amount
FROM ranked WHERE place = 1"""

DUPLICATE_PAYMENT_REVIEW_SQL = f"""WITH {LINES},
paid AS (SELECT *, {CATEGORY} AS cat FROM lines WHERE service_day IS NOT NULL AND paid_amount > 0),
first AS (SELECT member_id, plan_year, service_day, cat, paid_amount, min((received_at, claim_id, line_no)) AS original
    FROM paid WHERE cat IS NOT NULL GROUP BY ALL)
SELECT claim_id, line_no, member_id, paid_amount, original[2] AS original_claim_id, original[3] AS original_line_no
FROM paid JOIN first USING (member_id, plan_year, service_day, cat, paid_amount) WHERE claim_id <> original[2]"""

PHARMACY_DAYS_COVERED_SQL = f"""WITH {CURRENT}, {LINES},
fills AS (SELECT DISTINCT member_id, service_day AS day FROM lines SEMI JOIN (
        SELECT member_id FROM cur WHERE 1 IN ({', '.join(CONDS)})) USING (member_id)
    WHERE plan_year = 2 AND service_day BETWEEN 1 AND 365 AND {CATEGORY} = 'pharmacy'),
per AS (SELECT member_id, count(*)::INT AS fills, min(day) AS first_fill, list(day) AS days FROM fills GROUP BY 1),
calendar AS (SELECT member_id, d, len(list_filter(days, lambda x: x BETWEEN d - 29 AND d)) > 0 AS covered
    FROM per, range(1, 366) t(d) WHERE d >= first_fill),
gaps AS (SELECT member_id, count(*) AS gap FROM (
        SELECT *, d - row_number() OVER (PARTITION BY member_id ORDER BY d) AS run FROM calendar WHERE NOT covered)
    GROUP BY member_id, run),
total AS (SELECT member_id, count_if(covered)::INT AS days_covered FROM calendar GROUP BY 1)
SELECT member_id, fills, first_fill, days_covered, days_covered / (366 - first_fill)::DOUBLE AS pdc,
    coalesce((SELECT max(gap) FROM gaps g WHERE g.member_id = per.member_id), 0)::INT AS longest_gap,
    days_covered * 10 >= 8 * (366 - first_fill) AS adherent
FROM per JOIN total USING (member_id)"""

PLAN_COST_INDEX_SQL = f"""WITH risk AS ({EXPECTED_COST_SCORE_SQL}), used AS ({MEMBER_UTILIZATION_SUMMARY_SQL}), {CURRENT},
plans AS (SELECT {PLAN} AS plan_type, count(*)::BIGINT AS members, sum(months_enrolled_y1)::BIGINT AS member_months,
        sum(y1_total_paid) AS paid, sum(prorated_cost) AS rule
    FROM cur JOIN risk USING (member_id) JOIN used USING (member_id) WHERE prorated_cost IS NOT NULL GROUP BY 1),
scaled AS (SELECT *, rule * (SELECT sum(paid) / nullif(sum(rule), 0) FROM plans) AS expected FROM plans)
SELECT plan_type, members, member_months, paid, expected, paid / nullif(member_months, 0) AS paid_pmpm,
    expected / nullif(member_months, 0) AS expected_pmpm, paid / nullif(expected, 0) AS cost_index FROM scaled"""

STREAMING_MEMBER_FEATURES_SQL = _FEATURE_PART + "member_id, " + ", ".join([
    "y1_total_paid", "y1_claim_count", "y1_avg_claim", "y1_max_claim", *[f"y1_paid_{c}" for c in CATEGORY_NAMES],
    "y1_er_visits", "y1_ip_admits", "y2_total_paid",
]) + " FROM feat"

QUERIES: dict[str, str] = {
    "member_feature_build": MEMBER_FEATURES_SQL,
    "member_utilization_summary": MEMBER_UTILIZATION_SUMMARY_SQL,
    "member_spend_by_category": MEMBER_SPEND_BY_CATEGORY_SQL,
    "member_acute_visit_counts": MEMBER_ACUTE_VISIT_COUNTS_SQL,
    "member_outcome_spend": MEMBER_OUTCOME_SPEND_SQL,
    "cost_threshold": COST_THRESHOLD_SQL,
    "high_cost_label": HIGH_COST_LABEL_SQL,
    "member_sdoh_enrich": MEMBER_SDOH_ENRICH_SQL,
    "member_encodings": MEMBER_ENCODINGS_SQL,
    "expected_cost_score": EXPECTED_COST_SCORE_SQL,
    "member_visit_crosstab": MEMBER_VISIT_CROSSTAB_SQL,
    "measure_diabetes_care": _single_measure_sql(1),
    "measure_inpatient_followup": _single_measure_sql(2),
    "measure_not_ed_reliant": _single_measure_sql(3),
    "measure_behavioral_health": _single_measure_sql(4),
    "measure_chronic_pharmacy": _single_measure_sql(5),
    "quality_measures": QUALITY_MEASURES_SQL,
    "quality_measures_by_plan": QUALITY_MEASURES_BY_PLAN_SQL,
    "quality_measures_by_area": QUALITY_MEASURES_BY_AREA_SQL,
    "streaming_quality_measures": QUALITY_MEASURES_SQL,
    "quality_measure_report": QUALITY_MEASURE_REPORT_SQL,
    "measure_csv_export": MEASURE_CSV_EXPORT_SQL,
    "member_measure_gaps": MEMBER_MEASURE_GAPS_SQL,
    "cohort_members": COHORT_MEMBERS_SQL,
    "cohort_claims": COHORT_CLAIMS_SQL,
    "distinct_plan_types": DISTINCT_PLAN_TYPES_SQL,
    "member_current_snapshot": MEMBER_CURRENT_SNAPSHOT_SQL,
    "streaming_claims_ingest": CLAIM_LINES_DEDUP_LOAD_SQL,
    "streaming_member_spend": MEMBER_YEAR_SPEND_SQL,
    "streaming_daily_arrivals": STREAMING_DAILY_ARRIVALS_SQL,
    "streaming_high_cost_alerts": STREAMING_HIGH_COST_ALERTS_SQL,
    "cost_by_deprivation_band": COST_BY_DEPRIVATION_BAND_SQL,
    "high_cost_profile_by_plan": HIGH_COST_PROFILE_BY_PLAN_SQL,
    "condition_cost_profile": CONDITION_COST_PROFILE_SQL,
    "cost_persistence_by_decile": COST_PERSISTENCE_BY_DECILE_SQL,
    "population_summary": POPULATION_SUMMARY_SQL,
    "member_score_rank": MEMBER_SCORE_RANK_SQL,
    "cumulative_confusion": CUMULATIVE_CONFUSION_SQL,
    "roc_auc": ROC_AUC_SQL,
    "average_precision": AVERAGE_PRECISION_SQL,
    "lift_at_k": LIFT_AT_K_SQL,
    "capture_at_k": CAPTURE_AT_K_SQL,
    "gain_curve": GAIN_CURVE_SQL,
    "outreach_top_fraction": OUTREACH_TOP_FRACTION_SQL,
    "predict_proba": PREDICT_PROBA_SQL,
    "predict_class": PREDICT_CLASS_SQL,
    "pharmacy_gap_top_spenders": PHARMACY_GAP_TOP_SPENDERS_SQL,
    "member_version_history": MEMBER_VERSION_HISTORY_SQL,
    "plan_cost_index": PLAN_COST_INDEX_SQL,
    "streaming_member_features": STREAMING_MEMBER_FEATURES_SQL,
}
