"""Baseline price forecasting, validation, backtests and smoothing-based alternatives."""
