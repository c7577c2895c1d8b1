"""Reading the action log and its companion tables, parsing raw log lines,
and writing results."""
