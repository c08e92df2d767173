"""The producer and the Structured Streaming consumers."""
