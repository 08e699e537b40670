"""The silver layer: cleaned star schemas and incrementally loaded tables."""
