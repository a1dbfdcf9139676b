"""Sales, customer, market basket and data quality reports."""
