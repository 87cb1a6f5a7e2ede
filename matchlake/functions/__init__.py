"""Column expressions shared by the operators: calendar, labels, odds
arithmetic and the ranked probability score. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""
