"""Small NumPy solvers that Spark tasks call on inputs of bounded size."""
