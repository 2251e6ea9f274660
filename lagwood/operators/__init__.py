"""DataFrame operators, parameterized by the key columns of a series or run. They read no files."""
