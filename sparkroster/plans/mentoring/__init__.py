"""Mentoring: mentor matching and analysis of mentorship chains and networks."""
