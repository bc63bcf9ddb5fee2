"""Reading and writing the stored tables, hire files and report exports."""
