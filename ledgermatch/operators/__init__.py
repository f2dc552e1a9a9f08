"""DataFrame transformations. Table and file I/O is handled by ``jobs``."""
