"""Column expressions and the code that runs inside Python tasks (page reader,
rating kernels, streaming state)."""
