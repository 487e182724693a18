"""Readers for the service's tables, locale packs, JSON specs and delivered files."""
