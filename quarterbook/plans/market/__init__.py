"""Cross-company market analyses."""
