"""DataFrame operators. Each works on tables; most also work on streams."""
