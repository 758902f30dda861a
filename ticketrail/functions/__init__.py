"""Column expressions for lenient numeric parsing, wall-clock timestamps, CSV text and JSON events."""
