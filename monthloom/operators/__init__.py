"""Generic DataFrame transformations, independent of the trip and incident domains."""
