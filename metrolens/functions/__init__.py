"""Column expressions: native Spark functions only, so they stay inside
whole-stage code generation."""
