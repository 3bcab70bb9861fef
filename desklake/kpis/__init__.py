"""Service KPIs and dashboard tables, computed from the ticket fact table."""
