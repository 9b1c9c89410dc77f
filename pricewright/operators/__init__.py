"""Generic DataFrame transformations, independent of the listings domain."""
