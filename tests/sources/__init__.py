"""Tests for readers, writers and intermediate storage."""
