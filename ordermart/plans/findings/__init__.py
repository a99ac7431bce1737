"""Reconciliation checks and follow-up analyses."""
