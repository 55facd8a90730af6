"""Column expressions shared by the plans. All are built-in Spark expressions."""
