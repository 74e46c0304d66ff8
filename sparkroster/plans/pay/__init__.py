"""Pay: rankings, bands, outliers and totals."""
