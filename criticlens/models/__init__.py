"""Models fitted by Spark jobs.

Models are immutable: `fit` returns a fitted copy that exposes predictions as column expressions.
Model size depends only on the hyperparameters, never on the number of training rows.
"""
