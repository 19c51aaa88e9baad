"""Structured Streaming jobs: the tick source, the stateful feature operator,
its sinks, streaming prediction counts and streaming scoring."""
