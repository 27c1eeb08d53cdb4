"""Column expressions and vectorized kernels used by the operators."""
