"""Data models: two staging views and three marts, implemented as DataFrame transformations."""
