"""Column expressions for offer texts, plus the HTML helper run inside extraction tasks."""
