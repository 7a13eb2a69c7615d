"""Incrementally loaded tables and customer change history."""
