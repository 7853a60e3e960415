"""Column functions: JSON kinds and exact numbers, date-time parsing, JSON-line serialisation."""
