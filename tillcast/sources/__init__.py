"""Storage readers and writers. A location is any path or URI that Spark can access."""
