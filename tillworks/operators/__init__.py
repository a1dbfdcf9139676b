"""Reusable DataFrame transformations: validation, loading, versioning, joins and KPIs."""
