"""Batch jobs that export and load data, publish the model and dashboard datasets, and apply updates."""
