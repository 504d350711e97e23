"""Column expressions for strings, timestamps, JSON and cryptography, using Spark's built-in functions."""
