"""churnlens: retention analytics for a digital-wallet payment log, built on Spark.

The library turns a payment log and an account table into per-user early-engagement
features, cohort summaries, churn-model evaluation, uplift targeting, experiment
sizing, fairness audits and campaign recommendations. Every operator takes and
returns Spark DataFrames so that the work runs distributed and lazily.
"""

__version__ = "0.1.0"
