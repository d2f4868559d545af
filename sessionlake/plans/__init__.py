"""Composed jobs: day transform, backfill, slicing, warehouse loads, daily run."""
