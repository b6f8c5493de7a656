"""Forecasters for many series at once, with tuning and backtesting."""
