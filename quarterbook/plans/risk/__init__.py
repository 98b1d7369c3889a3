"""Training, scoring and explainability for the distress model."""
