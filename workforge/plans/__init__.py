"""The workforce pipeline: models and reports composed from the generic operators."""
