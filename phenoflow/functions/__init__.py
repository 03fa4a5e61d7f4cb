"""Column expressions and the small numeric kernels used inside tasks."""
