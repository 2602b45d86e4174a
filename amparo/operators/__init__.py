"""DataFrame operators that Spark lacks, or whose built-in equivalents suffer from data skew."""
