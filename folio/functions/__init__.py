"""Column expressions shared by the dump and upload parsers; all run JVM-side."""
