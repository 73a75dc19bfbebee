"""Ranking models: MLlib gradient-boosted trees, and additive models with gradients computed by Spark aggregations."""
