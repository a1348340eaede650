"""Prediction, segmentation, recommendation and anomaly detection models trained on warehouse data."""
