"""Reports on reading and record tables, implemented as DataFrame transformations."""
