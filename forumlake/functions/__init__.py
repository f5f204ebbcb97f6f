"""Column expressions: every function here returns a ``Column`` built from
Spark built-ins, so it runs inside whole-stage code generation."""
