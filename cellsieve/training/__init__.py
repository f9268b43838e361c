"""Model training on labelled texts."""
