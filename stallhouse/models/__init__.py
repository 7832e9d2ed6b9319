"""Warehouse models defined as DataFrame transformations: staging, the star schema and seller analytics."""
