"""Tables loaded from externally generated reports, for storefronts without raw hit data."""
