"""Readers and writers for gateflow's tables and landing zones."""
