"""Structured Streaming versions of the call-log reports."""
