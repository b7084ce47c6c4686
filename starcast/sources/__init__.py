"""Readers and writers for input files, stored tables, saved models and the predictions CSV."""
