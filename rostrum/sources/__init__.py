"""Readers, report writers and tables persisted between job runs."""
