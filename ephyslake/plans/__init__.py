"""Jobs and analyses built from the operators."""
