"""Structured Streaming jobs over file streams of posts, reviews and activity."""
