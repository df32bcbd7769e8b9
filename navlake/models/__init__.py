"""Similarity search, factor models, style analysis, classification and forecasting."""
