"""Pipelines that chain operators into materialised, resumable stage tables."""
