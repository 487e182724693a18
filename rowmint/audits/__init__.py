"""Data quality checks and profiling for delivered files and staged rows."""
