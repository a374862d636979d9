"""Column expressions used by the operators: wire codec, strict feed parsing,
storage decimals, time bucketing and display formatting. All are built-in
Spark expressions, so they stay inside whole-stage code generation."""
