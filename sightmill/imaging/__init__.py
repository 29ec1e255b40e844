"""Small NumPy helpers that Spark tasks apply to one frame at a time."""
