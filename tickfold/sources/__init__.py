"""Read and clean the input tables, and store results."""
