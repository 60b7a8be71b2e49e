"""Query plans over a data folder: each function reads the tables it needs and returns a DataFrame."""
