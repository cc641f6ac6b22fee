"""Reading the store's tables and writing results."""
