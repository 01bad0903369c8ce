"""Content reports: page types, listing filters, site search and the help centre."""
