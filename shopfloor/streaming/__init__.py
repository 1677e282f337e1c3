"""Structured Streaming versions of the routing and cost-history feeds."""
