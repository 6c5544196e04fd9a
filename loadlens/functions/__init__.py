"""Column expressions for timestamps, exact arithmetic and text, plus executor-side XML parsing."""
