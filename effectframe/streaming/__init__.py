"""Structured Streaming jobs that keep tables, effects and predictions current as data arrives."""
