"""Composed jobs: the staged retail pipeline and the named queries built on it."""
