"""Row-level and aggregate expressions shared by the operators."""
