"""Readers that turn raw feeds into typed rows, and sinks that write results."""
