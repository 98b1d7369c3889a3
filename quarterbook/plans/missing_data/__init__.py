"""Reports on missing KPIs by company."""
