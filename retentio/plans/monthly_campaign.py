"""The monthly campaign: score, explain, choose offers and spend the budget."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import risk_tier
from ..sources.versioned import write_next
from .explain import explain_stored
from .features import feature_base
from .policy import allocate, best_offer


def explained_scores(base: DataFrame, nodes: DataFrame) -> DataFrame:
    """(customerID, churn_probability, top_factor) by a model saved as nodes.

    ``top_factor`` is the feature with the largest absolute attribution, of equals the first by name.
    """
    found = explain_stored(base, nodes).groupBy("customerID").agg(
        (F.first("base_value") + F.sum("attribution")).alias("raw"), F.min(F.struct(-F.abs("attribution"), "feature")).alias("top"))
    return found.select("customerID", (1 / (1 + F.exp(-F.col("raw")))).alias("churn_probability"), F.col("top.feature").alias("top_factor"))


def run_monthly_campaign(extracts: DataFrame, offers: DataFrame, nodes: DataFrame, root: str, budget: float = 5000.0, top_n: int = 20) -> DataFrame:
    """The contact list: whom to contact in which order, with which offer, and what drives their risk.

    Writes ``scores`` of all current subscribers and ``contacts`` below ``root``.
    """
    base = feature_base(extracts)
    scores = write_next(explained_scores(base, nodes), f"{root}/scores")
    scored = base.select("customerID", "MonthlyCharges", "tenure").join(scores, "customerID").withColumn("risk_tier", risk_tier("churn_probability"))
    taken = allocate(best_offer(scored, offers), budget, top_n)
    contacts = taken.join(scores.select("customerID", "top_factor"), "customerID")
    return write_next(contacts.select("rank", "customerID", "churn_probability", "risk_tier", "top_factor", "policy_id", "cost", "roi"), f"{root}/contacts")
