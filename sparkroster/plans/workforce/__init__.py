"""Workforce analytics: employee records, departments, segments and hiring."""
