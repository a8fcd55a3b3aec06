"""Structured Streaming upkeep of current rows, forecasts and request answers."""
