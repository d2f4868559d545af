"""Readers and writers: day CSV files, the lake, run outputs and the warehouse."""
