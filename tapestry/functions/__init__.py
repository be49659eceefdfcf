"""Column expressions shared by every job: cleaning, symbol decoding and periods."""
