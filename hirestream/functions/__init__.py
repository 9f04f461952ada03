"""Column functions: JavaScript-compatible text rules and the word lists."""
