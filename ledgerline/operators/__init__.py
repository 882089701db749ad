"""Reusable DataFrame operators: de-duplication, relational helpers, sketches, graph, model."""
