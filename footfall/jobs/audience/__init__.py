"""Audience jobs: visitor counts, profiles and retention."""
