"""Batch pipelines composed from the operators and models."""
