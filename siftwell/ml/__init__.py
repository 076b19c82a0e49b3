"""Tabular modelling on MLlib: splits, features, learners, rebalancing, tuning and metrics."""
