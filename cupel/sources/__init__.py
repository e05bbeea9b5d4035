"""File readers and writers for drop folders and raw text files, plus synthetic sample data."""
