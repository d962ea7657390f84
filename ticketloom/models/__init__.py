"""Prediction, segmentation and matrix completion models trained on cleaned incident data."""
