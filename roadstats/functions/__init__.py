"""Column expressions shared by the operators: parsing, calendar, geometry, labels."""
