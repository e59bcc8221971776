"""Weighting, prediction, segmentation, recommendation and forecasting models built on engagement data."""
