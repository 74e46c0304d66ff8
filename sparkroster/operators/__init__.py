"""Reusable `DataFrame -> DataFrame` transformations.

Keys may be heavily skewed, so none of these sends an entire group to a single task.
"""
