"""Incident demand forecasting per canton from the daily panel, without look-ahead leakage."""
