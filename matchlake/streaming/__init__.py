"""Structured Streaming jobs: live fixture state from the result feed and the
latest quote per fixture, source and bet variable."""
