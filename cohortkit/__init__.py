"""Cleaning, cohort evaluation and propensity targeting for a card rollout, on Apache Spark."""

__version__ = "0.1.0"
