"""Merchandising jobs: banner and carousel performance, and cart-add attribution."""
