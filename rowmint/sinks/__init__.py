"""Writers for delivered CSV, JSON and XML files, and for the Parquet tables that store job results."""
