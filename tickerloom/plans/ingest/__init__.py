"""The bronze layer: source files are landed unchanged and loaded into raw tables as strings."""
