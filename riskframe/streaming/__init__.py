"""Structured Streaming jobs for incoming scoring requests and served scores."""
