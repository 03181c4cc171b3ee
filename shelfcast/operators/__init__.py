"""Batch operators: pure, lazy functions of DataFrames grouped by business area."""
