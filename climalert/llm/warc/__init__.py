"""Read and write web archives (WARC, ISO 28500)."""
