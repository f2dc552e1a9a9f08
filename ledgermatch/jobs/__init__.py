"""Jobs that read and write files and stored tables. All paths are passed as arguments."""
