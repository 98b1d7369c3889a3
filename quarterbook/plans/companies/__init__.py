"""Company-level analyses."""
