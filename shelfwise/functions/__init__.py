"""Column expressions shared by the models: exact decimal ratios, calendar
attributes, delivery classification and stock-level tests."""
