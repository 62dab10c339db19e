"""Ready-to-run jobs: each takes a session and the folder holding the landed
tables (``raw_messages``, ``channels``, ``roster_pages``, ``polls``) and
returns the result DataFrame."""
