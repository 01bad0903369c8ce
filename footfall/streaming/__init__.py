"""Streaming jobs whose tables stay exact despite late, duplicate or out-of-order rows."""
