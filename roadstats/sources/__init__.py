"""Readers for the feed, the stored detected table, frames, detections and images."""
