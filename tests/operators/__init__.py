"""Tests that compare the operators with native Spark windows or brute-force implementations."""
