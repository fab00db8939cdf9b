"""Structured Streaming jobs: the same operators on unbounded input, with
checkpoints, watermarks and exactly-once sinks."""
