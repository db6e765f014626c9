"""End-to-end jobs, one module per data domain."""
