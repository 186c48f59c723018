"""Read-only Spark SQL over event tables, built-in views and user-defined views."""
