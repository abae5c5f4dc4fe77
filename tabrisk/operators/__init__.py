"""DataFrame operators that work on any table and take column names as arguments."""
