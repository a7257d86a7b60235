"""Column functions: text rules, secret names and statement screening."""
