"""Input readers, raw delivery parsers and output storage."""
