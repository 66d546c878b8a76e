"""DataFrame operators of the protection report, grouped by the data they work on."""
