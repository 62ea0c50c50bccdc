"""Business reports built on the feeds: usage, revenue, products, calls, balances and trips."""
