"""Trade reports, implemented as DataFrame transformations."""
