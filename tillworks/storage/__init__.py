"""Tables persisted between job runs, on any file system that Spark can write to."""
