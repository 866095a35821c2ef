"""The payment rules applied to the feed read as a stream, with checkpointed resume."""
