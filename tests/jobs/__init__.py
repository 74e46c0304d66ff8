"""Tests for job outputs, failure recovery, and results that cannot be expressed in SQL."""
