"""Extract order records from saved pages, store them and validate them."""
