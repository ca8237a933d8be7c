"""NumPy routines that Spark tasks run on a single block of bounded size."""
