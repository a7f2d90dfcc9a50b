"""Jobs over an input folder of tables, one function per result table."""
