"""Investment analysis jobs: market cycles, crises, growth, comparisons and backtests."""
