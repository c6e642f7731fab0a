"""Column expressions shared by the reports: exact ratios, calendar logic, labels and text."""
