"""Forecasting, segmentation and recommendation models trained on the shop's historical data."""
