"""Build and maintain the KPI table."""
