"""Spark ML models of churn and offer response, and their explanations."""
