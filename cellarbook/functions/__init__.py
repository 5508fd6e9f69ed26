"""Column expressions for parsing raw values, URLs and HTML."""
