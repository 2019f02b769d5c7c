"""DataFrame operators over captured cells and step outputs."""
