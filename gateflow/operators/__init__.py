"""DataFrame -> DataFrame operators over gate events, visits and payloads."""
