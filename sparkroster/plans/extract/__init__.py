"""Processing of the flat export from the legacy HR system."""
