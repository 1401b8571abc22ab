"""Boosted-tree modelling on Spark ML: learner input, training with early stopping,
cross-validation, random and nested search, scoring, explanation and blending."""
