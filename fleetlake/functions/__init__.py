"""Column expressions shared by the operators: time, paths, payloads, geography and text."""
