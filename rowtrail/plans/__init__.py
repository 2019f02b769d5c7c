"""Pipelines of steps, the example jobs, and scoped replay."""
