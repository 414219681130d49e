"""Structured Streaming jobs, their runners and the stateful processors behind them."""
