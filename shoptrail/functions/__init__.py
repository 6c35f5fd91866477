"""Column expressions. None of them reads data or starts a job."""
