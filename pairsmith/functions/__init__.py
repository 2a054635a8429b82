"""Column expressions: prompt text, templates, JSON request and reply fields."""
