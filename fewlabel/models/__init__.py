"""Classifiers: MLlib random forests with label indexing, and a nearest-centroid model."""
