"""Mappings from the hospital source schema (``t_*``) to the target tables."""
