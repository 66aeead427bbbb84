"""Modelling jobs: predictions, segmentation, forecasts and adjusted ratings."""
