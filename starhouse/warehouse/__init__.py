"""Table definitions, Spark catalog registration and the load audit log."""
