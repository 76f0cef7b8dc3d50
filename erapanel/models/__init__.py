"""Boosted tree models, data-parallel training and hyperparameter search."""
