"""The enforcement job and the roadside producer as Structured Streaming queries."""
