"""Scheduled job settings and run history."""
