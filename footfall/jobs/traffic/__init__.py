"""Jobs for hits, sessions and traffic sources."""
