"""Splitting, feature selection, training, evaluation and scoring, all on DataFrames and MLlib."""
