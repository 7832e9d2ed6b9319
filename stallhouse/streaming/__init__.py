"""Structured Streaming versions of the loads, alerts and seller metrics."""
