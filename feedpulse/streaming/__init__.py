"""Structured Streaming applications: the edit-feed application and the
member-activity application, plus the payload transports they publish to."""
