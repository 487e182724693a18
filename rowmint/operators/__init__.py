"""DataFrame operators that generate values or reshape tables for output."""
