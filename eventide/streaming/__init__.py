"""Structured Streaming forms of the operators, with restart-safe sinks.

Every sink here is idempotent per micro-batch id: a batch replayed after a
failure rewrites exactly what it wrote before, so together with the query
checkpoint each input row affects the output once.
"""
