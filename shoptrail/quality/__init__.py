"""Data quality checks: expectation suites, data loss audits and table profiling."""
