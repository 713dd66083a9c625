"""Empty inputs, all-tied scores and users without payments."""

from pyspark.sql import functions as F

from churnlens.operators import evaluation as ev
from churnlens.operators import features as feat
from churnlens.sources.tables import ddl

USERS = ("user_id long, city_tier int, age_group string, archetype string, churned int, txn_d7 long, "
         "value_d7 double, txn_d14 long, value_d14 double, has_first_p2m_d14 int, first_p2m_day int, "
         "cat_diversity long, p2m_ratio double, total_txn long, total_value double")


def test_empty_scores(spark):
    rows = spark.createDataFrame([], "user_id long, model string, churn_prob double, y int")
    assert ev.auc_table(rows).count() == 0
    assert ev.roc_curve(rows).count() == 0
    assert ev.pr_curve(rows).count() == 0


def test_all_tied_scores(spark):
    rows = spark.createDataFrame([(i, "m", 0.5, i % 2) for i in range(10)],
                                 "user_id long, model string, churn_prob double, y int")
    assert ev.auc_table(rows).first()["auc"] == 0.5
    curve = ev.roc_curve(rows).orderBy("point_idx").collect()
    assert [(p["fpr"], p["tpr"]) for p in curve] == [(0.0, 0.0), (1.0, 1.0)]
    assert set(r["midrank"] for r in ev.midranks(rows).collect()) == {5.5}


def test_users_without_payments_get_empty_history(spark):
    accounts = spark.createDataFrame([(1, None, 2, "18-24", "Regular", 0), (2, None, None, None, None, 1)],
                                     "user_id long, signup_ts timestamp, city_tier int, age_group string, "
                                     "archetype string, churned int")
    payments = spark.createDataFrame([], ddl("payments"))
    u = {r["user_id"]: r for r in feat.user_table(accounts, payments).collect()}
    assert u[1]["first_p2m_day"] == 999 and u[1]["total_txn"] == 0 and u[1]["value_d14"] == 0.0
    assert u[2]["city_tier"] is None and u[2]["p2m_ratio"] == 0.0
