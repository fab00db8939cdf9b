"""Writers: folder sinks, partitioned sinks, text export and fan-out."""
