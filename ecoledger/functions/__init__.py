"""Column expressions: periods, lenient numbers and text clean-up."""
