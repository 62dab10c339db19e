"""Scans of the landed tables, batch or streaming, always with a fixed schema."""

from feedpulse.sources.feed import read_channels, read_edit_feed
from feedpulse.sources.activity import read_activity_polls, read_roster_pages

__all__ = ["read_channels", "read_edit_feed", "read_activity_polls", "read_roster_pages"]
