"""End-to-end batch jobs, each parameterized by input and output paths."""
