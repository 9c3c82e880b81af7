"""File I/O: readers, caches and stores."""
