"""Column expressions shared by the operators; all built-in, so they stay in codegen."""
