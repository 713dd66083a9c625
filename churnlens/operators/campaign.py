"""Whom to send the offer, and whether the uplift scores find the right users.

Users are ordered over all of them without bringing them together: scores have few distinct
values, so places come from a running total over the scores' counts, and ties are ordered
score by score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.constants import DEFAULT_BUDGET
from churnlens.functions.ordered import running_totals, tenth, value_histogram
from churnlens.operators.trial import arm_outcomes


def affordable_offers(scenarios: DataFrame, default_budget: float = DEFAULT_BUDGET) -> DataFrame:
    """``n_offers`` that each scenario's budget pays for; none at a cost that is not positive."""
    budget = F.coalesce(F.col("budget"), F.lit(default_budget))
    offers = F.when(F.col("offer_cost") > 0, F.floor(budget / F.col("offer_cost"))).otherwise(F.lit(0))
    return scenarios.select("scenario_id", "offer_cost", offers.cast("long").alias("n_offers"))


def campaign_send_list(segmented: DataFrame, scenarios: DataFrame) -> DataFrame:
    """Per scenario the Persuadables who get the offer, highest uplift first, ties by smaller id.

    Users whom no budget reaches are dropped before they are placed."""
    offers = affordable_offers(scenarios)
    users = segmented.where(F.col("segment") == "Persuadable").select("user_id", "uplift")
    higher = running_totals(value_histogram(users, [], "uplift"), [], "uplift", ["n"], descending=True)
    reached = higher.crossJoin(F.broadcast(offers.agg(F.max("n_offers").alias("most")))).where(F.col("n_before") < F.col("most"))
    tied = users.join(reached.select("uplift", F.col("n_before").alias("higher")), "uplift").withColumn("one", F.lit(1))
    placed = running_totals(tied, ["uplift"], "user_id", ["one"]).select(
        "user_id", "uplift", (F.col("higher") + F.col("row_pos") + 1).alias("send_rank"))
    return placed.join(F.broadcast(offers), F.col("send_rank") <= F.col("n_offers")).select(
        "scenario_id", "send_rank", "user_id", "uplift", (F.col("send_rank") * F.col("offer_cost")).alias("total_cost"))


def uplift_gain_curve(outcomes: DataFrame, segmented: DataFrame) -> DataFrame:
    """Extra retention in the experiment if only users down to each decile of predicted uplift got the offer.

    The users are reduced to counts per uplift value before anything is ordered."""
    rows = arm_outcomes(outcomes).join(segmented.select("user_id", "uplift"), "user_id")
    treated = F.col("treatment") == 1
    hist = rows.groupBy("uplift").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(treated).alias("n1"), F.sum(F.when(treated, F.col("retained")).otherwise(0)).alias("k1"),
        F.sum(F.when(~treated, F.col("retained")).otherwise(0)).alias("k0"))
    ranked = running_totals(hist, [], "uplift", ["n"], descending=True)
    total = hist.agg(F.sum("n").alias("total"), (F.sum("k1") / F.nullif(F.sum("n1"), F.lit(0))
                                                 - F.sum("k0") / F.nullif(F.sum(F.col("n") - F.col("n1")), F.lit(0))).alias("lift"))
    deciles = ranked.crossJoin(F.broadcast(total)).groupBy(tenth("n_before", "total").alias("decile"), "total", "lift").agg(
        F.sum("n1").alias("n_treated"), F.sum(F.col("n") - F.col("n1")).alias("n_control"),
        (F.sum(F.col("uplift") * F.col("n")) / F.sum("n")).alias("mean_uplift"), F.sum("k1").alias("k1"), F.sum("k0").alias("k0"))
    down_to = Window.partitionBy("total").orderBy("decile")  # ten rows
    sums = {c: F.sum(c).over(down_to) for c in ("n_treated", "n_control", "k1", "k0")}

    def difference(k1, n1, k0, n0):
        return k1 / F.nullif(n1, F.lit(0)) - k0 / F.nullif(n0, F.lit(0))

    reach = (sums["n_treated"] + sums["n_control"]) / F.col("total")
    return deciles.select(
        "decile", "n_treated", "n_control", "mean_uplift",
        difference(F.col("k1"), F.col("n_treated"), F.col("k0"), F.col("n_control")).alias("observed_uplift"), reach.alias("reach"),
        (reach * difference(sums["k1"], sums["n_treated"], sums["k0"], sums["n_control"])).alias("gain"), (reach * F.col("lift")).alias("random_gain"))
