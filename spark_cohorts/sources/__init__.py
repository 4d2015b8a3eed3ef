"""Sources and sinks: raw extracts in, staged and published tables out."""
