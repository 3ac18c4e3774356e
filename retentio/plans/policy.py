"""Retention offers: eligibility, expected ROI, best offer and budgeted campaigns.

Money is computed in exact decimals and rounded half up to cents, so half-cent costs
(a 30% bill share of 70.35 is 21.105) round the same everywhere.  The offer catalogue
is small and does not grow with the customer base; it is joined with a size-checked
broadcast, so scoring never shuffles the customer rows for it.  The budget walk is
inherently sequential, but it only ever walks ``3 x top_n`` candidates: the candidates
come from a distributed top-k, and the walk is a JVM-side ``aggregate`` over that
bounded array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import hash_unit, normalise_id, risk_tier, usable_score
from ..operators.latest import attach_scalars, latest_per_key
from ..operators.ranking import hash_bucket, row_rank
from ..session import work_dir
from ..sources.tables import Tables
from ..sources.versioned import write_next
from .subscribers import CURRENT_SQL, WS_SQL, current_subscribers

# Largest catalogue joined by broadcast; offer catalogues are a handful of rows.
MAX_BROADCAST_POLICIES = 100_000

# Months of billing that make up a customer's lifetime value in the ROI rule.
LTV_MONTHS = 24

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(14,2)"


def latest_scores(score_log: DataFrame, versions: list[str] | None = None) -> DataFrame:
    """Latest usable score per (model_version, normalised customerID).

    Usable means neither null nor NaN; latest is the largest scored_at, then request_id.
    """
    rows = score_log.where(usable_score("churn_probability"))
    if versions is not None:
        rows = rows.where(F.col("model_version").isin(*versions))
    rows = rows.withColumn("customerID", normalise_id("customerID"))
    return latest_per_key(
        rows, ["model_version", "customerID"], ["scored_at", "request_id"], ["churn_probability", "threshold"]
    )


def scored_current(tables: Tables, model_version: str) -> DataFrame:
    """Current subscribers with a latest score of one version: customerID, p, m, t, tier."""
    scores = latest_scores(tables.score_log, [model_version]).select("customerID", "churn_probability")
    cur = current_subscribers(tables.extracts, ["MonthlyCharges", "tenure"]).select("customerID", "MonthlyCharges", "tenure")
    return cur.join(scores, "customerID", "inner").withColumn("risk_tier", risk_tier("churn_probability"))


def _catalogue(policies: DataFrame) -> DataFrame:
    n = policies.count()
    return F.broadcast(policies) if n <= MAX_BROADCAST_POLICIES else policies


def _offer_columns(p: Column, m: Column) -> dict[str, Column]:
    """Exact cost and ROI of an offer row (policy columns in scope), before rounding."""
    m_d = m.cast("decimal(12,4)")
    p_d = p.cast("decimal(18,15)")
    cost = F.when(
        F.col("cost_type") == "percentage_of_charges",
        m_d * F.col("cost_value").cast("decimal(10,6)") * F.col("cost_months"),
    ).otherwise(F.col("fixed_cost").cast("decimal(12,4)"))
    ltv = m_d * LTV_MONTHS
    r0 = F.lit(1).cast("decimal(1,0)") - p_d
    r1 = F.least(F.lit(1).cast("decimal(1,0)"), r0 + F.col("retention_probability_boost").cast("decimal(10,6)"))
    roi = ltv * (r1 - r0) - cost
    return {
        "_cost": F.round(cost, 2).cast(MONEY),
        "_ltv": F.round(ltv, 2).cast(MONEY),
        "_roi": F.round(roi, 2).cast(MONEY),
        "_r0": (F.lit(1.0) - p),
        "_r1": F.least(F.lit(1.0), F.lit(1.0) - p + F.col("retention_probability_boost")),
    }


def _eligible(t: Column, tier: Column) -> Column:
    return F.array_contains(F.col("target_segments"), tier) & t.between(F.col("min_tenure"), F.col("max_tenure"))


def eligible_offers(scored: DataFrame, policies: DataFrame, key: str = "customerID") -> DataFrame:
    """Every eligible (row, offer) with cost, ltv, retain_before/after and ROI."""
    p, m, t, tier = F.col("churn_probability"), F.col("MonthlyCharges"), F.col("tenure"), F.col("risk_tier")
    base = scored.where(m.isNotNull() & t.isNotNull() & tier.isNotNull())
    joined = base.join(_catalogue(policies), _eligible(t, tier), "inner")
    return joined.withColumns(_offer_columns(p, m))


def best_offer(scored: DataFrame, policies: DataFrame, key: str = "customerID") -> DataFrame:
    """Each row of ``scored`` with its best eligible offer, or 'no_action' (cost null, roi 0).

    The largest rounded ROI wins, the smaller priority on ties; a negative ROI may win.
    """
    p, m, t, tier = F.col("churn_probability"), F.col("MonthlyCharges"), F.col("tenure"), F.col("risk_tier")
    cond = m.isNotNull() & t.isNotNull() & tier.isNotNull() & _eligible(t, tier)
    cat = _catalogue(policies).select(
        "policy_id", "priority", "cost_type", "cost_value", "cost_months", "fixed_cost",
        "retention_probability_boost", "target_segments", "min_tenure", "max_tenure",
    )
    joined = scored.join(cat, cond, "left").withColumns(_offer_columns(p, m))
    pick = F.max(
        F.when(
            F.col("policy_id").isNotNull(),
            F.struct(F.col("_roi").alias("roi"), (-F.col("priority")).alias("neg_priority"),
                     F.col("policy_id").alias("policy_id"), F.col("_cost").alias("cost")),
        )
    ).alias("_best")
    carried = [c for c in scored.columns if c != key]
    best = joined.groupBy(key).agg(pick, *[F.first(c).alias(c) for c in carried])
    return best.select(
        key,
        *carried,
        F.coalesce(F.col("_best.policy_id"), F.lit("no_action")).alias("policy_id"),
        F.col("_best.cost").cast(MONEY).alias("cost"),
        F.coalesce(F.col("_best.roi"), F.lit(0).cast(MONEY)).cast(MONEY).alias("roi"),
    )


def best_policy_rows(tables: Tables, model_version: str) -> DataFrame:
    return best_offer(scored_current(tables, model_version), tables.policies)


def best_policy_per_customer(spark: SparkSession, tables_dir: str, model_version: str = "churn-gbt-4.0") -> DataFrame:
    """Best retention offer (or no action) for every current subscriber scored by a version."""
    best = best_policy_rows(Tables(spark, tables_dir), model_version)
    return best.select("customerID", "churn_probability", "risk_tier", "policy_id", "cost", "roi")


def eligible_offer_roi(spark: SparkSession, tables_dir: str, model_version: str = "churn-gbt-4.0") -> DataFrame:
    """Every eligible offer per current scored subscriber with cost, lifetime value and ROI."""
    t = Tables(spark, tables_dir)
    rows = eligible_offers(scored_current(t, model_version), t.policies)
    return rows.select(
        "customerID", "policy_id", "priority", F.col("_cost").alias("cost"), F.col("_ltv").alias("ltv"),
        F.col("_r0").alias("retain_before"), F.col("_r1").alias("retain_after"), F.col("_roi").alias("roi"),
    )


# ---------------------------------------------------------------------------------------
# Budgeted campaign


def campaign_candidates(best: DataFrame, top_n: int) -> DataFrame:
    """The first 3 x top_n offers by ROI descending, then customerID: a distributed top-k."""
    offers = best.where(F.col("policy_id") != "no_action")
    return offers.orderBy(F.col("roi").desc(), F.col("customerID").asc()).limit(3 * top_n)


def _candidate_array(candidates: DataFrame) -> DataFrame:
    item = F.struct(
        (-F.col("roi")).alias("neg_roi"), F.col("customerID").alias("customerID"),
        F.col("churn_probability").alias("churn_probability"), F.col("risk_tier").alias("risk_tier"),
        F.col("policy_id").alias("policy_id"), F.col("cost").alias("cost"), F.col("roi").alias("roi"),
    )
    return candidates.agg(F.sort_array(F.collect_list(item)).alias("cands"))


def _walk(cands: Column, budget: Column, top_n: int) -> Column:
    """Walk candidates in order, taking each whose cost fits what is left of the budget."""
    init = F.struct(budget.cast(MONEY_TOTAL).alias("left"), F.array().cast(
        "array<struct<customerID:string,churn_probability:double,risk_tier:string,policy_id:string,"
        "cost:decimal(12,2),roi:decimal(12,2)>>").alias("taken"))

    def step(acc: Column, x: Column) -> Column:
        fits = (F.size(acc["taken"]) < top_n) & (x["cost"] <= acc["left"])
        taken_item = F.struct(x["customerID"].alias("customerID"), x["churn_probability"].alias("churn_probability"),
                              x["risk_tier"].alias("risk_tier"), x["policy_id"].alias("policy_id"),
                              x["cost"].alias("cost"), x["roi"].alias("roi"))
        return F.when(
            fits,
            F.struct((acc["left"] - x["cost"]).cast(MONEY_TOTAL).alias("left"),
                     F.concat(acc["taken"], F.array(taken_item)).alias("taken")),
        ).otherwise(acc)

    return F.aggregate(cands, init, step)["taken"]


def allocate(best: DataFrame, budget: float, top_n: int) -> DataFrame:
    """Contact list of one campaign: rank (order of taking) and the taken offers."""
    arr = _candidate_array(campaign_candidates(best, top_n))
    walked = arr.select(F.posexplode(_walk(F.col("cands"), F.lit(budget), top_n)).alias("pos", "o"))
    return walked.select(
        (F.col("pos") + 1).cast("int").alias("rank"), "o.customerID", "o.churn_probability", "o.risk_tier",
        "o.policy_id", "o.cost", "o.roi",
    )


def retention_campaign_allocation(
    spark: SparkSession, tables_dir: str, budget: float = 5000.0, top_n: int = 20,
    model_version: str = "churn-gbt-4.0", output_path: str | None = None,
) -> DataFrame:
    """Which customers to contact with which offer under a budget; the contact list is written."""
    out = allocate(best_policy_rows(Tables(spark, tables_dir), model_version), budget, top_n)
    return write_next(out, output_path or work_dir(spark, "campaigns"))


def _summary_columns(n: Column, cost: Column, roi: Column, budget: Column) -> list[Column]:
    cost = F.coalesce(cost, F.lit(0)).cast(MONEY_TOTAL)
    roi = F.coalesce(roi, F.lit(0)).cast(MONEY_TOTAL)
    util = F.when(budget != 0, F.round((cost * 100 / budget.cast("decimal(14,2)")), 1)).otherwise(0).cast("double")
    rpd = F.when(cost != 0, roi.cast("double") / cost.cast("double")).otherwise(0.0)
    return [budget.cast("double").alias("budget"), n.cast("long").alias("n_selected"), cost.alias("total_cost"),
            roi.alias("total_roi"), util.alias("utilisation_pct"), rpd.alias("roi_per_dollar")]


def allocation_summary(
    spark: SparkSession, tables_dir: str, budget: float = 5000.0, top_n: int = 20, model_version: str = "churn-gbt-4.0"
) -> DataFrame:
    """Totals of one budgeted campaign: cost, ROI, contacts, budget use, ROI per dollar."""
    alloc = allocate(best_policy_rows(Tables(spark, tables_dir), model_version), budget, top_n)
    agg = alloc.agg(F.count("*").alias("n"), F.sum("cost").alias("c"), F.sum("roi").alias("r"))
    return agg.select(*_summary_columns(F.col("n"), F.col("c"), F.col("r"), F.lit(budget)))


BUDGET_MULTIPLIERS = [0.6, 0.8, 0.9, 1.0, 1.1, 1.2, 1.5]


def budget_sensitivity(
    spark: SparkSession, tables_dir: str, base_budget: float = 5000.0, top_n: int = 100,
    model_version: str = "churn-gbt-4.0", multipliers: list[float] | None = None,
) -> DataFrame:
    """The campaign rerun at several budgets over one candidate list, one summary row each."""
    mults = multipliers or BUDGET_MULTIPLIERS
    arr = _candidate_array(campaign_candidates(best_policy_rows(Tables(spark, tables_dir), model_version), top_n))
    grid = spark.createDataFrame([(float(m),) for m in mults], "multiplier double")
    runs = attach_scalars(grid, arr).withColumn("budget", F.round(F.col("multiplier") * base_budget, 2))
    walked = runs.select("multiplier", "budget", _walk(F.col("cands"), F.col("budget"), top_n).alias("taken"))
    totals = walked.select(
        "multiplier", "budget", F.size("taken").alias("n"),
        F.aggregate("taken", F.lit(0).cast(MONEY_TOTAL), lambda a, x: (a + x["cost"]).cast(MONEY_TOTAL)).alias("c"),
        F.aggregate("taken", F.lit(0).cast(MONEY_TOTAL), lambda a, x: (a + x["roi"]).cast(MONEY_TOTAL)).alias("r"),
    )
    return totals.select("multiplier", *_summary_columns(F.col("n"), F.col("c"), F.col("r"), F.col("budget")))


def random_targeting_comparison(
    spark: SparkSession, tables_dir: str, budget: float = 5000.0, top_n: int = 100,
    model_version: str = "churn-gbt-4.0", seed: int = 42, random_share: float = 0.05,
) -> DataFrame:
    """Targeted campaign ROI against contacting hash-chosen subscribers for the same budget."""
    t = Tables(spark, tables_dir)
    best = best_policy_rows(t, model_version)
    alloc = allocate(best, budget, top_n)
    targeted = alloc.agg(F.count("*").alias("targeted_n"), F.coalesce(F.sum("roi"), F.lit(0)).cast("double").alias("targeted_roi"))
    k = t.policies.where(F.col("fixed_cost") > 0).agg(
        F.floor(F.lit(budget) / F.min("fixed_cost")).cast("long").alias("random_k")
    )
    hashed = best.select("customerID", "MonthlyCharges", hash_unit(f"{seed}:", "customerID").alias("_h"))
    ranked = row_rank(hashed, [], ["_h", "customerID"], name="_pos", bucket=hash_bucket("_h"))
    picked = ranked.join(k, F.col("_pos") <= F.col("random_k"), "inner")
    rnd = picked.agg(
        F.count("*").alias("random_n"),
        (F.lit(random_share) * F.coalesce(F.sum(F.coalesce("MonthlyCharges", F.lit(0.0))), F.lit(0.0))).alias("random_roi"),
    )
    out = attach_scalars(attach_scalars(targeted, k), rnd)
    return out.select(
        "targeted_n", "targeted_roi", "random_k", "random_n", "random_roi",
        (F.lit(100.0) * (F.col("targeted_roi") - F.col("random_roi")) / F.greatest(F.col("random_roi"), F.lit(1.0))).alias(
            "improvement_pct"
        ),
    )


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) for the exact offer jobs.

LATEST_SCORES_SQL = (
    "sl AS (SELECT model_version, upper(trim(customerID, " + WS_SQL + ")) AS cid, request_id, scored_at, "
    "churn_probability AS p, threshold FROM score_log WHERE churn_probability IS NOT NULL AND NOT isnan(churn_probability)), "
    "latest AS (SELECT * FROM sl QUALIFY row_number() OVER (PARTITION BY model_version, cid "
    "ORDER BY scored_at DESC, request_id DESC) = 1)"
)

_TIER_SQL = "CASE WHEN {p} IS NULL THEN NULL WHEN {p} <= 0.3 THEN 'low' WHEN {p} <= 0.6 THEN 'medium' ELSE 'high' END"

OFFER_SQL = """
offer_x AS (
  SELECT s.*, r.policy_id, r.priority,
    CASE WHEN r.cost_type = 'percentage_of_charges'
         THEN CAST(s.m AS DECIMAL(12,4)) * CAST(r.cost_value AS DECIMAL(10,6)) * r.cost_months
         ELSE CAST(r.fixed_cost AS DECIMAL(12,4)) END AS cost_x,
    CAST(s.m AS DECIMAL(12,4)) * 24 AS ltv_x,
    1 - CAST(s.p AS DECIMAL(18,15)) AS r0_x,
    least(1, 1 - CAST(s.p AS DECIMAL(18,15)) + CAST(r.retention_probability_boost AS DECIMAL(10,6))) AS r1_x,
    1.0 - s.p AS retain_before,
    least(1.0, 1.0 - s.p + r.retention_probability_boost) AS retain_after
  FROM scored s JOIN retention_policies r
    ON s.m IS NOT NULL AND s.t IS NOT NULL AND s.tier IS NOT NULL
   AND list_contains(r.target_segments, s.tier) AND s.t BETWEEN r.min_tenure AND r.max_tenure),
offers AS (
  SELECT *, CAST(round(cost_x, 2) AS DECIMAL(12,2)) AS cost, CAST(round(ltv_x, 2) AS DECIMAL(12,2)) AS ltv,
    CAST(round(ltv_x * (r1_x - r0_x) - cost_x, 2) AS DECIMAL(12,2)) AS roi FROM offer_x),
best AS (
  SELECT s.*, coalesce(o.policy_id, 'no_action') AS policy_id, o.cost AS cost,
         coalesce(o.roi, CAST(0 AS DECIMAL(12,2))) AS roi
  FROM scored s LEFT JOIN (SELECT * FROM offers QUALIFY row_number() OVER (PARTITION BY k ORDER BY roi DESC, priority) = 1) o
    ON o.k = s.k)
"""

SCORED_SQL = (
    "scored AS (SELECT c.customerID AS k, c.customerID, l.p AS churn_probability, l.p, c.MonthlyCharges AS m, c.MonthlyCharges, "
    "c.tenure AS t, " + _TIER_SQL.format(p="l.p") + " AS tier FROM cur c JOIN latest l "
    "ON l.cid = c.customerID AND l.model_version = 'churn-gbt-4.0')"
)

_BODY = CURRENT_SQL + ", " + LATEST_SCORES_SQL + ", " + SCORED_SQL + ", " + OFFER_SQL
_BASE = "WITH " + _BODY
_BASE_REC = "WITH RECURSIVE " + _BODY

BEST_POLICY_PER_CUSTOMER_SQL = (
    _BASE + "SELECT customerID, churn_probability, tier AS risk_tier, policy_id, cost, roi FROM best"
)

ELIGIBLE_OFFER_ROI_SQL = (
    _BASE + "SELECT customerID, policy_id, priority, cost, ltv, retain_before, retain_after, roi FROM offers"
)

# The budget walk as a recursive query over the ranked candidates.
_WALK_SQL = """,
cands AS (SELECT *, row_number() OVER (ORDER BY roi DESC, customerID) AS pos FROM best
          WHERE policy_id <> 'no_action' ORDER BY roi DESC, customerID LIMIT 3 * {top_n}),
walk(pos, left_budget, n_taken, took) AS (
  SELECT 0, CAST({budget} AS DECIMAL(14,2)), 0, false
  UNION ALL
  SELECT c.pos,
         CASE WHEN w.n_taken < {top_n} AND c.cost <= w.left_budget THEN w.left_budget - c.cost ELSE w.left_budget END,
         CASE WHEN w.n_taken < {top_n} AND c.cost <= w.left_budget THEN w.n_taken + 1 ELSE w.n_taken END,
         w.n_taken < {top_n} AND c.cost <= w.left_budget
  FROM walk w JOIN cands c ON c.pos = w.pos + 1),
alloc AS (SELECT CAST(w.n_taken AS INTEGER) AS rank, c.customerID, c.churn_probability, c.tier AS risk_tier,
                 c.policy_id, c.cost, c.roi, c.MonthlyCharges
          FROM walk w JOIN cands c ON c.pos = w.pos WHERE w.took)
"""

RETENTION_CAMPAIGN_ALLOCATION_SQL = (
    _BASE_REC + _WALK_SQL.format(top_n=20, budget=5000)
    + "SELECT rank, customerID, churn_probability, risk_tier, policy_id, cost, roi FROM alloc"
)

ALLOCATION_SUMMARY_SQL = (
    _BASE_REC + _WALK_SQL.format(top_n=20, budget=5000)
    + "SELECT CAST(5000 AS DOUBLE) AS budget, count(*) AS n_selected, "
    "CAST(coalesce(sum(cost), 0) AS DECIMAL(14,2)) AS total_cost, CAST(coalesce(sum(roi), 0) AS DECIMAL(14,2)) AS total_roi, "
    "CAST(round(coalesce(sum(cost), 0) * 100 / CAST(5000 AS DECIMAL(14,2)), 1) AS DOUBLE) AS utilisation_pct, "
    "CASE WHEN coalesce(sum(cost), 0) <> 0 THEN CAST(sum(roi) AS DOUBLE) / CAST(sum(cost) AS DOUBLE) ELSE 0.0 END AS roi_per_dollar "
    "FROM alloc"
)

RANDOM_TARGETING_COMPARISON_SQL = (
    _BASE_REC + _WALK_SQL.format(top_n=100, budget=5000)
    + """, k AS (SELECT CAST(floor(5000 / min(fixed_cost)) AS BIGINT) AS random_k FROM retention_policies WHERE fixed_cost > 0),
rnd AS (SELECT b.*, row_number() OVER (ORDER BY CAST('0x' || substr(md5('42:' || b.customerID), 1, 8) AS BIGINT), b.customerID) AS rpos FROM best b),
r AS (SELECT count(*) AS random_n, 0.05 * coalesce(sum(coalesce(MonthlyCharges, 0.0)), 0.0) AS random_roi FROM rnd, k WHERE rpos <= random_k),
t AS (SELECT count(*) AS targeted_n, CAST(coalesce(sum(roi), 0) AS DOUBLE) AS targeted_roi FROM alloc)
SELECT targeted_n, targeted_roi, random_k, random_n, random_roi,
       100.0 * (targeted_roi - random_roi) / greatest(random_roi, 1.0) AS improvement_pct FROM t, k, r"""
)
