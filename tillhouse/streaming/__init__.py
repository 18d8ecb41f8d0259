"""Streaming jobs that incrementally update stored tables as staging files arrive."""
