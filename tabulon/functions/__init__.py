"""Column expressions shared by the jobs; they stay inside Spark's code generation."""
