"""Purchase data cleaning and reports built on the cleaned data."""
