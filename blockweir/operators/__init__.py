"""DataFrame operators that Spark lacks, or whose built-in versions handle skewed keys poorly."""
