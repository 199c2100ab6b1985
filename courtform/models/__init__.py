"""Boosted trees, linear models and rating systems, all fitted by Spark aggregations."""
