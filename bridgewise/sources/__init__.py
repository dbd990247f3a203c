"""Sources and sinks: rating tables, raw export lines and scores or communities as text lines."""
