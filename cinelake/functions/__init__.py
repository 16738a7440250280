"""Column expressions shared by operators: record codecs, validity checks, calendar helpers."""
