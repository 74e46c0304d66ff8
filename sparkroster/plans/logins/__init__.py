"""Analysis of login times, locations and anomalous accounts. All times are UTC."""
