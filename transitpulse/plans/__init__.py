"""Transit analyses implemented as DataFrame transformations."""
