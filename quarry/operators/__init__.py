"""Reusable operators: top-k, dimension joins, quality metrics, sketches, graphs, splits."""
