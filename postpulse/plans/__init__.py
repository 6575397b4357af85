"""Reports and jobs built from the operators, each with a runner over a
folder of raw tables."""
