"""Input readers, table storage and export writers for any file system that Spark supports."""
