"""Batch jobs that train models and update the warehouse."""
