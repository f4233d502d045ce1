"""Schema-validated input readers and output storage."""
