"""Generation plans, derived from specs and requests before any data is generated."""
