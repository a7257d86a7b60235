"""Reading tables, describing them, and writing share-safe copies."""
