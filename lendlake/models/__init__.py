"""Prediction and clustering models trained on the lending history."""
