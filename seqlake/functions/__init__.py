"""Column expressions for paths, FASTQ headers, run names and dates. All run inside the JVM."""
