"""Learners, cross-validation and the stacked ensemble."""
