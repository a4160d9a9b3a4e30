"""Jobs that build and maintain the stored tables of a namespace."""
