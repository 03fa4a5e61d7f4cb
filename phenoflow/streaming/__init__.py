"""Jobs that keep stored tables current while files or actions arrive."""
