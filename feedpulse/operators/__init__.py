"""DataFrame -> DataFrame operators over edits and activity."""
