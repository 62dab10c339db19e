"""feedpulse: Spark jobs for wiki edit feeds and developer-activity polls.

Raw colour-coded edit-feed lines and polled activity responses are turned
into typed tables, then into trailing-window counts, per-channel top lists,
vandalism reverts, hourly edit-rate statistics and activity leaderboards.
Every operator is a ``DataFrame -> DataFrame`` function, so the same code
serves batch history and Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
