"""Jobs: compositions of operators that read the sources from a folder."""
