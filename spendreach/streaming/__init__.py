"""Streaming jobs that update tables as files arrive, with exactly-once recovery on restart."""
