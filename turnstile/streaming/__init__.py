"""Train-arrival streams: payloads to keyed messages, topics, and file and keyed sinks."""
