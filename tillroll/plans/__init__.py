"""Jobs over an input folder: read the tables, run the operators, write results."""
