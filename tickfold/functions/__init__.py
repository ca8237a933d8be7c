"""Column expressions: scalar helpers and aggregate metrics."""
