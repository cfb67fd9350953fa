"""Generic DataFrame operators: keys, sampling, lookups, profiling and validation."""
