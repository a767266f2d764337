"""Real-time jobs that consume the listing topic with Structured Streaming."""
