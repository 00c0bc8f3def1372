"""Column expressions: every function returns a Spark ``Column`` and runs inside codegen."""
