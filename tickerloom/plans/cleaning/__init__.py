"""Cleaning rules that turn raw tables into the typed, deduplicated rows used by all jobs."""
