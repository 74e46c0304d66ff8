"""Skill frequency, salary and co-occurrence analysis. Skill names are matched exactly."""
