"""User, article and user-article features, and their encoding for model training.

No function here takes targets, so a held-out click cannot leak into a feature.
"""
