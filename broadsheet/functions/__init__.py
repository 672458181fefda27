"""Row-level helpers: Spark SQL expression builders and Arrow batch conversions."""
