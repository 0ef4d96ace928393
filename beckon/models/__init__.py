"""Acceptance classifiers and member recommendation models, all trained on Spark."""
