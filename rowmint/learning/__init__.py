"""Infer new specs by learning from stored specs and delivered files."""
