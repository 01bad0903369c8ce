"""Paid and owned channels: app attribution and email campaigns."""
