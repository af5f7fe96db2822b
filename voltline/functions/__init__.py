"""Column functions: payload codecs and text rendering."""
