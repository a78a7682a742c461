"""Run Structured Streaming queries with durable outputs and checkpoint recovery."""
