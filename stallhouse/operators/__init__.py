"""Generic DataFrame operators that Spark lacks, or whose built-in versions process a whole group in a single task."""
