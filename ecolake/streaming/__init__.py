"""Structured Streaming consumers of the enrolment feed."""
